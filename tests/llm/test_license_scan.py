"""Licence notices in texts: phrases at all their places, and changed copies of whole notices."""

import random
import re

import pytest

from claimspark.llm import license_scan
from claimspark.llm.license_scan import NAMES, NOTICES


def text_of(label):
    return next(n.text for n in NOTICES if n.label == label and n.slack)


def scanned(spark, texts, notices=NOTICES):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r.doc_id: r for r in license_scan.find_notices(docs, notices).collect()}


def test_phrases_are_found_at_every_place(spark):
    draw = random.Random(3)
    words = ["MIT", "License", "apache", "general", "Public", "license,", "é", "x-y", "10", " ", "mit license", "\0"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([0, 2, 30, 400]))) for _ in range(120)]
    found = scanned(spark, texts)
    for i, text in enumerate(texts):
        parts = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = sorted((at, label) for phrase, label in NAMES.items() for at in range(len(parts))
                        if parts[at:at + len(phrase.split())] == phrase.split())
        assert found[i].n_words == len(parts)
        assert sorted((n.start, n.label) for n in found[i].notices if NOTICES[n.notice].text in NAMES) == places


def test_every_notice_is_found_in_its_own_text(spark):
    found = scanned(spark, [f"Copyright by someone\n# {n.text.upper()}\nend" for n in NOTICES])
    for i, notice in enumerate(NOTICES):
        assert (i, 1.0) in [(n.notice, pytest.approx(n.share)) for n in found[i].notices]


def test_changed_copies_count_and_loose_words_do_not(spark):
    mit = text_of("mit")
    changed = mit.replace("free of charge, ", "").replace("associated documentation files", "its files").replace("merge, ", "merge, fork, ")
    loose = " ".join(random.Random(1).sample(mit.split(), len(mit.split())))
    without_phrase = mit.replace("without restriction", "with restrictions")
    found = scanned(spark, [changed, loose, without_phrase, f"{mit} {'word ' * 50_000} {mit}", None, "", "plain text"])
    labels = {i: [n.label for n in r.notices] for i, r in found.items()}
    assert labels == {0: ["mit"], 1: [], 2: [], 3: ["mit", "mit"], 4: [], 5: [], 6: []}
    assert 0.6 < found[0].notices[0].share < 1
    assert (found[4].n_words, found[6].n_words) == (0, 2)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "MIT License", 1), (1, "MIT License", 2), (1, "MIT License", 2)], "doc_id long, text string, notices int")
    assert [(r.n_words, len(r.notices)) for r in license_scan.find_notices(docs).collect()] == [(2, 1)] * 3
    assert license_scan.find_notices(docs.where("false")).collect() == []


def test_a_phrase_must_be_part_of_its_notice():
    with pytest.raises(ValueError, match="isn't part"):
        license_scan.PositionalIndex([license_scan.Notice("own", "some text", ("other text",))])
