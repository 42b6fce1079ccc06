"""Line, near-duplicate and benchmark search against brute force over all pairs."""

import random
import re
from collections import defaultdict

import pytest

from claimspark.llm import ngram_join
from claimspark.llm.decontaminate import find_items
from claimspark.llm.line_dedup import drop_repeated_lines

DOCS = "doc_id long, text string, node string, keys int, drops int, n_lines int, value int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "n", 1, 2, 3, 4) for i, t in rows], DOCS).repartition(4)


def test_repeated_lines(spark):
    draw = random.Random(7)
    pool = [f"Shared line {k} that is surely longer than forty characters" for k in range(12)] + ["short", "", "é" * 39, "é" * 40]
    vary = lambda line: draw.choice([line, line.upper() if line.isascii() else line, f"\t {line}\r", line + "\u00a0"])
    rows = [(i, "\n".join(vary(draw.choice(pool)) for _ in range(draw.randint(0, 6)))) for i in range(60)]
    rows += [(60, None), (61, ""), (None, pool[0]), (5, rows[5][1]), (62, "own text\n" * 30_000 + pool[0])]

    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(own := holders.get(key(x), ())) < 5 or i == max(own)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    # A filter that is full changes nothing but the number of lines shuffled.
    full = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table(spark, rows), bits=16).collect()]
    assert sorted(full, key=str) == sorted(expected, key=str)
    assert drop_repeated_lines(table(spark, rows).where("false")).collect() == []


def shingle_set(text, n):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, n, percent):
    sets = [shingle_set(t, n) for _, t in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[top(i)].append(rows[i][0])
    return sorted((rows[i][0], len(sets[i]), min(groups[top(i)])) for i in range(len(rows)))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("tile", [2048, 8])
def test_near_duplicates(spark, monkeypatch, n, percent, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    draw = random.Random(n)
    word = lambda: f"w{draw.randint(0, 3000)}"
    rows = []
    for _ in range(12):
        words = [word() for _ in range(draw.choice([1, 4, 60, 200]))]
        for _ in range(draw.choice([1, 2, 40])):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), draw.choice([" ", "\n "]).join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "ONE two"), (1004, "one  Two"), (1005, "É b"), (1006, "é b")]
    found = ngram_join.near_duplicates(table(spark, rows), n, percent)
    assert sorted(map(tuple, found.collect())) == brute_components(rows, n, percent)


def test_near_duplicates_of_odd_ids(spark):
    rows = [(1, "a b c d"), (1, "x y z u"), (2, "x y z u"), (None, "a b c d"), (None, None)]
    found = [(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(table(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, 1), (2, 1), (None, 1), (None, None)], key=str)
    assert ngram_join.near_duplicates(table(spark, rows).where("false")).collect() == []


def test_benchmark_items(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randint(0, 400)}"
    items = [(k, " ".join(word() for _ in range(draw.choice([1, 3, 5, 9, 30, 120])))) for k in range(25)]
    items += [(90, None), (91, "?!"), (None, "a b c d e f")]
    rows = []
    for i in range(80):
        words = [word() for _ in range(draw.choice([0, 20, 500]))]
        inner = (draw.choice(items)[1] or "").split()
        for _ in range(draw.choice([0, 0, 1, 3])):
            if inner:
                inner[draw.randrange(len(inner))] = word()
        at = draw.randint(0, len(words))
        rows.append((i, draw.choice([" ", ", "]).join(words[:at] + inner + words[at:]).title()))
    rows += [(500, None), (None, items[4][1]), (501, ""), (3, rows[3][1])]

    words_of = lambda text: re.findall(r"[^\W_]+", (text or "").lower())

    def shingles(text, n):
        words = words_of(text)
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    expected = set()
    for i, text in rows:
        for k, item in items:
            n = min(5, len(words_of(item)))
            wanted = shingles(item, n)
            if None not in (i, k) and wanted and 5 * len(wanted & shingles(text, n)) >= 4 * len(wanted):
                expected.add((i, k))
    item_table = spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, doc_id int")
    found = [(r.doc_id, r.item_id) for r in find_items(table(spark, rows), item_table).collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected
    assert find_items(table(spark, rows), item_table.where("false")).collect() == []
    assert find_items(table(spark, rows).where("false"), item_table).collect() == []


def test_short_items_and_scripts_without_blanks(spark):
    items = spark.createDataFrame(
        [(1, "Forty-two"), (2, "Paris"), (3, "水的沸点是多少？"), (4, "東京"), (5, "one two three four five"), (6, "カレー"), (7, "two"), (7, "of one two three four")],
        "item_id long, text string")
    rows = [
        (1, "They say the answer is forty two, as ever."),
        (2, "two forty, and then parisian food in one place"),
        (3, "考试的第一题：水的沸点是多少？请回答。"),
        (4, "私は東京タワーでカレーライスを食べた"),
        (5, "京東 is not it, PARIS is"),
        (6, "now one two three four five follow"),
        (7, "Paris"),
        (8, "the sum of one two three four"),
    ]
    found = lambda **more: {(r.doc_id, r.item_id, r.n_words) for r in find_items(table(spark, rows), items, **more).collect()}
    long = {(3, 3, 7), (6, 5, 5), (8, 7, 5)}
    assert found() == long | {(1, 1, 2), (1, 7, 1), (2, 7, 1), (4, 4, 2), (4, 6, 3), (5, 2, 1), (6, 7, 1), (7, 2, 1)}
    assert found(least_words=5) == long
