"""The corpus pipeline on small tables made for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, score int, drops int"
WORDS = {
    "en": "the of and to in that is was for it with as his on be at by this had not are but from or have an they which one you were her",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with a shared line, near copies, a benchmark item, another script and odd rows."""
    draw = random.Random(11)
    made = lambda lang, n: " ".join(draw.choice(WORDS[lang].split()) for _ in range(n))
    texts = {i: made("de" if i % 2 else "en", 120) for i in range(80)}
    shared = "This notice stands at the end of many documents here"
    for i in range(10, 20):
        texts[i] += "\n" + shared
    texts[31] = texts[30] + " the end"
    item = made("en", 30)
    texts[40] = made("en", 50) + " " + item + " " + made("en", 50)
    texts[50] = "это совсем другой язык и другие буквы " * 5
    # The text in another script has no label: a labelled one would teach that script.
    rows = [(i, t, None if i == 50 else "de" if i % 2 else "en", "s", len(t), "x", 1, 2) for i, t in texts.items()]
    rows += [(90, None, None, None, None, None, None, None), (91, "", "en", "s", 0, "x", 1, 2), (None, made("en", 60), "en", "s", 9, "x", 1, 2)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "the")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, shared


def test_each_stage_decides(spark, corpus):
    folder, texts, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).persist()
        assert kept.columns == names
        ids = lambda table: {r.doc_id for r in table.select("doc_id").collect()}
        gone.append(ids(docs) - ids(kept))
        docs = kept
    assert gone == [{50, 90, 91}, set(), {31}, {40}]
    left = {r.doc_id: r for r in docs.collect()}
    assert all(left[i].text == texts[i].removesuffix("\n" + shared) and left[i].n_chars == len(left[i].text) for i in range(10, 19))
    assert left[19].text == texts[19] and left[20].text == texts[20]


def test_run_returns_tokens_of_what_is_left(spark, corpus):
    folder, texts, _ = corpus
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*texts, None} - {31, 40, 50}
    assert found[20] == texts[20]


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
