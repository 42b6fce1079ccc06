import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimspark.llm.components import connected_components
from claimspark.llm.language_id import fit, identify
from claimspark.llm.sharding import deal
from claimspark.llm.vector_search import nearest


def test_components_of_stars_chains_and_loops(spark):
    edges = [(0, k) for k in range(1, 300)] + [(k, k + 1) for k in range(1000, 1100)] + [(5000, 5000), (None, 7), (6001, 6000), (6000, 6001)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    label = {r.node: r.component for r in rows}
    assert len(rows) == len(label) == 300 + 101 + 2
    assert Counter(Counter(label.values()).values()) == {300: 1, 101: 1, 2: 1}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_shards_follow_weights_and_grow_only_into_the_new_one(spark):
    records = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("slot"))
    records = records.union(records.where("id = 7"))
    weights = {0: 1.0, 1: 1.0, 2: 2.0, 3: 0.0}
    rows = deal(records, "id", weights, {**weights, 3: 1.0}).collect()
    assert len(rows) == 20_001
    counts = Counter(r.shard for r in rows)
    assert set(counts) == {0, 1, 2} and abs(counts[2] / len(rows) - 0.5) < 0.02
    for shard, n in counts.items():
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(n))
        ids = [r.id for r in own if r.id is not None]
        assert ids == sorted(ids)
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {3} and abs(len(moved) / len(rows) - 0.2) < 0.02
    assert deal(records.where("false"), "id", weights).collect() == []


WORDS = {
    "en": "the of and to in that is was for it with as his on be at by this had not are but from or have an they which one you were her all she there would their we",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ses mais comme ou si leur y dont deux être elle tout nous",
}


def test_languages_of_unseen_texts(spark):
    draw = random.Random(5)
    made = lambda lang, n: " ".join(draw.choice(WORDS[lang].split()) for _ in range(n))
    learned = [(i, made(lang, draw.randint(5, 80)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    learned += [(900, None, "en"), (901, "123", "xx"), (902, "abc", None)]
    model = fit(spark.createDataFrame(learned, "key long, text string, label string"))
    asked = [(i, made(lang, 30), lang) for i, lang in enumerate(list(WORDS) * 30)]
    odd = [(None, None, None), (-1, "", None), (-2, "12 + 3 = ?", "en"), (-3, "это совсем другой язык и другие буквы", None)]
    docs = spark.createDataFrame(asked + odd, "doc_id long, text string, score string").repartition(3)
    rows = identify(docs, model).collect()
    assert len(rows) == len(asked) + len(odd)
    by_id = {r.doc_id: r for r in rows}
    right = [by_id[i].lang_pred == lang and not by_id[i].rejected for i, _, lang in asked]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((by_id[i].lang_pred, by_id[i].score, by_id[i].rejected) == ("und", 0, True) for i in (None, -1, -2))
    assert by_id[-3].rejected
    untaught = fit(spark.createDataFrame([], "key long, text string, label string"))
    assert {r.lang_pred for r in identify(docs, untaught).collect()} == {"und"}
    assert identify(docs.where("false"), model).collect() == []


def test_a_language_left_out_is_rejected(spark):
    draw = random.Random(8)
    made = lambda lang: " ".join(draw.choice(WORDS[lang].split()) for _ in range(draw.randint(20, 80)))
    out, *known = WORDS
    model = fit(spark.createDataFrame([(i, made(lang), lang) for i, lang in enumerate(known * 60)], "key long, text string, label string"))
    asked = [(i, made(lang), lang) for i, lang in enumerate([*WORDS] * 50)]
    rows = identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    rejected = Counter(r.lang for r in rows if r.rejected)
    assert rejected[out] >= 48
    assert all(rejected[lang] <= 2 for lang in known)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(0, 30, 12_000)] + 0.4 * rng.normal(size=(12_000, 24))).astype(np.float32)
    vectors[100:160] = vectors[100]  # more copies than a search returns
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(20_000, None), (20_020, [0.0] * 24), (20_040, [float("nan")] * 24), (20_060, [None] * 24), (None, rows[0][1]), (20_080, [1.0, 2.0]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 12_000, 100))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, near in found.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 21)) and query not in [n[1] for n in near]
        assert [(-s, v) for _, v, s in near] == sorted((-s, v) for _, v, s in near)
        scores = (exact * exact[query]).sum(axis=1)
        assert np.allclose([s for _, _, s in near], scores[[v for _, v, _ in near]], rtol=1e-12)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        hits += len(set(best.tolist()) & {v for _, v, _ in near})
    assert hits / (20 * len(found)) >= 0.9


def test_few_vectors_give_all_there_are(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest(table, table.where("vec_id = 1")).collect())) == [(1, 1, 3, 2.0), (1, 2, 2, 0.0)]
    assert nearest(table.where("false"), table).collect() == []
    assert nearest(table, table.where("false")).collect() == []
