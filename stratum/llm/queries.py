"""Each operator applied to a folder of tables, as a function of ``(spark, root)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import alignment, bpe, chat, decontaminate, langid, ngram_join, passages, quality, secrets, token_files, toxicity, urls, vocab
from stratum.sources.stored import stored
from stratum.session import checkpoint_root

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
# Sites of advertisers, blocked where no rule decides.
BLOCKED_SITES = ["casino-win.example.com", "cheap-pills.example.com", "free-bets.example.com"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str = "doc_id"):
    """One of five folds; fold 0 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    spec = bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.digests(_table(spark, root, "documents"), spec)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit(docs.where(_fold() != 0), _table(spark, root, "labels").where(_fold() != 0))
    return toxicity.score(docs, model).select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, as counts and positions."""
    found = secrets.find_secrets(_table(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["order"] < 3)
    return found.select("row.doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share, with the copy that stays and those to remove."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    judged = decontaminate.judge(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return judged.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         decontaminate.digest("items").alias("items_sha256"), "contaminated")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return urls.judge(_table(spark, root, "pages"), urls.listed(spark, URL_RULES, BLOCKED_SITES))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    docs = _table(spark, root, "documents")
    found = langid.predict(docs, langid.fit(docs.where(_fold() != 0)))
    return found.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def rotated_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered once from the view of each participant."""
    return chat.rotate(_table(spark, root, "conversations"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.judge(_table(spark, root, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined by near-equal sets of three-word shingles, with the group each belongs to."""
    return ngram_join.ngram_components(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum, read back from compact files of token ids.

    Each document ends with id 1. The files go to a new folder below the shared checkpoint folder.
    """
    spec = bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(vocab.encode_words(token_files.in_order(_table(spark, root, "documents")), spec, end=1), path)
    return token_files.checksums(token_files.read_tokens(spark, path))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = alignment.align(_table(spark, root, "documents"), bpe.vocabulary(os.path.join(folder, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = stored(found.select("doc_id", "place", "n_a", "n_b", "n_groups", "links", digest), "aligned")
    rated = alignment.rate(found, stored(alignment.link_counts(found), "link-counts"))
    return found.drop("links").join(rated, "place", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_links", "n_best", "count_sum")], "groups_sha256")
