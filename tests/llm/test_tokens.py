"""Token ids, spans, archives and counts, against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimspark.llm import byte_words, edit_counts, id_archive, sentencepieces

TEXTS = ["", None, "Hello  world ", " ", "\n", "a\tb\nc  d", "ﬁne ① Ｆｕｌｌ width", "日本語のテキスト 。", "🙂 é e\u0301 \u200bzero\u00a0wide",
         "word " * 30_000, "x" * 20_000, "don't <|endoftext|> stop", "Hello  world "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_pieces_spans_and_decoding(docs, rules):
    import sentencepiece

    model = sentencepieces.read_model()
    if rules:  # the same pieces behind one of the library's own character maps
        model += sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        assert len(sentencepieces.PieceCodec(model).normaliser.replacements) > 1000
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepieces.encode_and_decode(docs, model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[4 if row.doc_id is None else row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        data = text.encode()
        assert all(0 <= a <= b <= len(data) for a, b in zip(row.begins, row.ends))
        assert row.begins == sorted(row.begins) and row.ends == sorted(row.ends)
        for piece, a, b in zip(library.encode(text, return_type="proto").pieces, row.begins, row.ends):
            if not library.is_byte(piece.id) and piece.surface:
                assert data[a:b].decode().strip() == piece.surface.strip()
        if rules and text.startswith("ﬁne"):  # "fi" came from one character of three bytes
            assert (row.begins[0], row.ends[0]) == (0, 5) and len(row.ids) < len(text)


def test_pieces_of_no_rows(docs):
    assert sentencepieces.encode_and_decode(docs.where("false"), sentencepieces.read_model()).collect() == []


@pytest.mark.parametrize("size", [1, 63, 64, 65, 4096, 4097, 20_000])
@pytest.mark.parametrize("bound", [2, 50_257, 1 << 17])
def test_blocks_round_trip(size, bound):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), bound - 1)
    counts, checksums, blocks = id_archive.pack(ids, bound)
    assert id_archive.unpack(counts, checksums, blocks, bound).tolist() == ids.tolist()


@pytest.mark.parametrize("bound", [1 << 20, 1 << 22, 1 << 28])
def test_blocks_of_large_ids_round_trip(bound):
    ids = np.random.default_rng(bound).integers(0, bound, 9000)
    ids[3000:6000] = ids[:3000]
    assert id_archive.unpack(*id_archive.pack(ids, bound), bound).tolist() == ids.tolist()


def test_columns_get_the_ids_of_the_library():
    from tokenizers import Tokenizer

    # Made up for the test: characters at which the tokenizer may or may not part words.
    parts = ["a", "b's", "'", "'t ", "''", " ", "  ", "\n", "\n\n", "\r\n", "\t", ".", ",", "_", "<|endoftext|>", "<|endo", "1", "23", "é", "ü",
             "ж", "Ω", "ª", "²", "×", "“", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "e\u0301", "日本", "🙂", "\x00", "\x1c", "\x7f", "don't"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 1, 2, 3, 5, 30]))) for _ in range(5000)] + [None, "", "x"]
    vocabulary = id_archive.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    encoder = byte_words.ColumnEncoder(vocabulary)
    for column in (pa.array(texts), pa.array(texts).slice(4990), pa.array(texts).slice(1, 0), pa.array([None, ""], pa.string())):
        ids, sizes = encoder.encode(column)
        expected = [e.ids for e in library.encode_batch_fast([t or "" for t in column.to_pylist()], add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes))[:-1]] == expected


def test_a_word_is_encoded_once_whatever_follows_it(monkeypatch):
    encoded = []
    encode = byte_words.ColumnEncoder._encode
    monkeypatch.setattr(byte_words.ColumnEncoder, "_encode", lambda self, pieces: encoded.extend(pieces) or encode(self, pieces))
    encoder = byte_words.ColumnEncoder(id_archive.read_vocabulary())
    encoder.encode(pa.array([f"the word{mark} the über{mark}\nthe word" for mark in (".", ",", "!", "?", ";", ":")]))
    assert sorted(encoded) == sorted(["the", " word", " the", " über", "\n", *".,!?;:"])


def test_repetitive_ids_shrink_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 50), 400)
    counts, checksums, blocks = id_archive.pack(ids, 50_000)
    assert sum(map(len, blocks)) < len(ids) * 2 / 4
    broken = bytearray(blocks[0])
    broken[10] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_archive.unpack(counts, checksums, [bytes(broken), *blocks[1:]], 50_000)


def test_archive_holds_the_documents_in_order(docs):
    from tokenizers import Tokenizer

    vocabulary = id_archive.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    archive = id_archive.write_archive(docs, vocabulary)
    rows = id_archive.id_checksums(id_archive.read_archive(archive, id_archive.id_bound(vocabulary, 0))).collect()
    start = 0
    by_id = sorted(rows, key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert [r.doc_id for r in by_id] == [None, 0, 1, 2, 3, *range(5, len(TEXTS))]
    for row in by_id:
        ids = library.encode(TEXTS[4 if row.doc_id is None else row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archive_of_no_rows(docs):
    vocabulary = id_archive.read_vocabulary()
    assert id_archive.read_archive(id_archive.write_archive(docs.where("false"), vocabulary), 50_257).collect() == []


def test_counts_after_edits_equal_a_fresh_count(spark):
    draw = random.Random(4)
    words = ["alpha", " beta", "  ", "\n", "don't", " 1234", "é", " ", "gamma-delta", "\t"]
    made = lambda n: "".join(draw.choice(words) for _ in range(n))
    texts = {i: made(draw.choice([0, 3, 400, 3000])) for i in range(30)}
    edits = [(i, k, draw.randint(-2, 9000), draw.randint(0, 9000), draw.choice([None, "", made(5), made(300)])) for i in texts for k in range(4)]
    edits += [(99, 0, 0, 1, "x"), (None, 0, 0, 1, "x"), (0, 9, None, None, "end")]
    docs = spark.createDataFrame([*texts.items(), (None, "a b"), (50, None)], "doc_id long, text string")
    vocabulary = id_archive.read_vocabulary()
    found = edit_counts.counts_after_edits(docs, spark.createDataFrame(edits, "doc_id long, seq int, start int, stop int, new string"), vocabulary)

    from tokenizers import Tokenizer
    library = Tokenizer.from_str(vocabulary)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    expected = {None: (2, 2), 50: (0, 0)}
    for i, text in texts.items():
        before = count(text)
        for _, _, start, stop, new in sorted((e for e in edits if e[0] == i), key=lambda e: e[1]):
            start = min(max(start or 0, 0), len(text))
            text = text[:start] + (new or "") + text[max(stop or 0, start):]
        expected[i] = before, count(text)
    assert {r.doc_id: (r.tokens_before, r.tokens_after) for r in found.collect()} == expected


def test_a_small_edit_encodes_little(spark):
    docs = spark.createDataFrame([(1, "some words " * 50_000)], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 0, 200_000, 200_004, "other")], "doc_id long, seq int, start int, stop int, new string")
    row = edit_counts.counts_after_edits(docs, edits, id_archive.read_vocabulary()).first()
    assert 0 < row.chars_encoded < 3 * edit_counts.LEAF
