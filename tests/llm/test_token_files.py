"""Compact token files: exact round trips, order and random access."""

import json
import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import queries, token_files, vocab


def spec_of(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("ids", [[0], [7] * 1024, [2**31 - 1, 0], [5, 6, 7, 40000] * 250, list(range(1000)), [1] * 1000 + [2**31 - 1] * 24])
def test_blocks_round_trip(ids):
    block = token_files.pack(np.array(ids, np.int32))
    assert token_files.unpack(b"xy" + block, 2)[:len(ids)].tolist() == ids


def test_outliers_leave_the_width_alone():
    rng = random.Random(1)
    ids = np.array([rng.randrange(100, 116) for _ in range(1024)], np.int32)
    plain = len(token_files.pack(ids))
    ids[[3, 500]] = 49_000
    assert plain == 8 + 1024 * 4 // 8 and len(token_files.pack(ids)) == plain + 2 * 6


def test_files_return_their_documents_in_order(spark, scratch):
    rng = random.Random(2)
    rows = [(rng.choice([None, rng.randrange(500)]), [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 30, 3000]))]) for _ in range(300)]
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) + [(501, None), (502, [9] * 2_000_000)]
    df = spark.createDataFrame(rows, "doc_id long, tokens array<int>").coalesce(1)
    path = f"file://{scratch}/tokens"
    token_files.write_tokens(df.withColumn("start", F.lit("a column of the same name")), path)
    got = token_files.read_tokens(spark, path).orderBy("start", F.size("tokens")).collect()
    everything = [i for _, ids in rows for i in ids or []]
    assert sorted((r.doc_id or -1, r.tokens) for r in got) == sorted((i or -1, ids or []) for i, ids in rows)
    assert all(everything[r.start:r.start + len(r.tokens)] == r.tokens for r in got)
    for start, count in [(0, 5), (1020, 10), (len(everything) - 3, 10), (70_000, 5000), (len(everything), 1), (4, 0)]:
        assert token_files.read_span(path, start, count).tolist() == everything[start:start + count]


def test_spans_cross_files(spark, scratch):
    df = spark.createDataFrame([(i, list(range(i, i + 100))) for i in range(40)], "doc_id long, tokens array<int>")
    path = f"file://{scratch}/tokens"
    token_files.write_tokens(df.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), path)
    with open(f"{scratch}/tokens/index.json", encoding="utf-8") as index:
        assert len(json.load(index)) > 1
    everything = [i for doc in range(40) for i in range(doc, doc + 100)]
    assert token_files.read_span(path, 0, 4000).tolist() == everything
    assert token_files.read_span(path, 950, 1100).tolist() == everything[950:2050]


def test_words_encode_as_the_public_tokenizer_does():
    tokenizers = pytest.importorskip("tokenizers")
    spec = spec_of("word_bpe_49k.json")
    texts = ["", " ", "It's  the CAFÉ's <|endoftext|> 12.345\t\n  end...'s", "é ≠ x.́ İ ΣΑΣ z\x1cy\x85 a_b, ¾! 漢字。", "x<|startoftext|>y z", "l'été, \"quoted\"?!"]
    theirs = tokenizers.Tokenizer.from_str(spec)
    ours = vocab.WordTokenizer(spec).encode(pa.array(texts)).to_pylist()
    assert ours == [theirs.encode(t, add_special_tokens=False).ids for t in texts]
    with pytest.raises(ValueError, match="joins"):
        vocab.WordTokenizer(spec_of("byte_bpe_50k.json"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_packed_documents_equal_plain_encoding(spark, data_dir, tables):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_str(spec_of("word_bpe_49k.json"))
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((d.doc_id, len(ids), crc32(np.array(ids, "<u4").tobytes())) for d in docs
                  for ids in [[*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]])
    got = sorted(queries.packed_documents(spark, f"{data_dir}/{tables}").collect(), key=lambda r: r.start)
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)


def test_no_documents_give_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(vocab.encode_words(token_files.in_order(docs), spec_of("word_bpe_49k.json")), f"file://{scratch}/none")
    assert token_files.read_tokens(spark, f"file://{scratch}/none").count() == 0
    assert token_files.read_span(f"file://{scratch}/none", 0, 9).tolist() == []
