"""Alignment of two tokenizers against plain loops over every token pair."""

import os
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from stratum.llm import alignment, queries
from stratum.llm.bpe import byte_letters

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")


class Plain:
    """Encodes whole texts and compares every token of one tokenizer with every one of the other."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.letters = byte_letters()

    def groups(self, text):
        """Groups as pairs of id lists."""
        if not text:
            return []
        a = self.a.encode(" " + text, add_special_tokens=False)
        raw_a = [bytes(self.letters[c] for c in token) for token in a.tokens]
        b = self.b.encode(text)
        raw_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, self.b.encode(text, out_type=str))]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            return []
        ends_a, ends_b = np.cumsum([len(r) for r in raw_a]).tolist(), np.cumsum([len(r) for r in raw_b]).tolist()
        common = sorted(set(ends_a) & set(ends_b))
        found = {end: ([], []) for end in common}
        for side, ids, ends in ((0, a.ids, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, ends):
                found[common[bisect_left(common, end)]][side].append(i)
        return list(found.values())

    def rows(self, docs):
        """The result of the query for ``(doc_id, text)`` rows."""
        all_groups = [self.groups(text) for _, text in docs]
        links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in all_groups]
        documents = Counter(pair for found in links for pair in found)
        best = {}
        for (a, _), n in documents.items():
            best[a] = max(best.get(a, 0), n)
        for (doc_id, _), groups, found in zip(docs, all_groups, links):
            text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                   sum(n for p, n in found.items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in found.items()),
                   sha256(text.encode()).hexdigest() if groups else "")


TEXTS = [None, "", " ", "  two  spaces\n\n and lines \n", "It's the café's <|endoftext|> <s>x</s> <0x41>", "漢字 🙂 é́", "a▁b", "▁", " tab\tend ",
         "aaaaaaaaaaaaaaaaaaaaaaa " * 3, "x\x1cy \x1cz \x85 q", "　wide space", "the end", "the end", "The 12345,678.90 ENDs", "word\nword \nword"]


def test_links_equal_those_of_every_token_pair(spark, scratch):
    docs = [(i, text) for i, text in enumerate(TEXTS)] + [(12, "the end"), (None, "the end")]
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, links string").write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in queries.aligned_documents(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(Plain().rows(docs), key=str)


@pytest.mark.parametrize("limit", [0, 10**9])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_aligned_documents_equal_plain_loops(spark, data_dir, monkeypatch, tables, limit):
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", limit)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in queries.aligned_documents(spark, f"{data_dir}/{tables}").collect()]
    assert sorted(got, key=str) == sorted(Plain().rows(docs), key=str)


def test_groups_end_where_tokens_of_both_end():
    a, b = alignment.token_groups(np.array([2, 3, 1, 4]), np.array([5, 2, 3]))
    assert (a.tolist(), b.tolist()) == ([0, 0, 1, 1], [0, 1, 1])


def test_long_groups_of_few_ids_keep_few_links():
    a, b = np.zeros(3000, np.int64), np.zeros(2000, np.int64)
    rows, columns, values = alignment.product(alignment.matrix(a, a, 1), alignment.matrix(b, b, 1))
    assert (rows.tolist(), columns.tolist(), values.tolist()) == ([0], [0], [6_000_000])


def test_no_documents_give_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert queries.aligned_documents(spark, scratch).count() == 0
