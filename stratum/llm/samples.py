"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_texts(docs: DataFrame, labels: DataFrame, count: int, usable: str) -> list[tuple]:
    """``(label, text)`` of up to ``count`` distinct texts for each label, picked and ordered by hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``; rows without either value
    are left out, and ``usable`` is a condition on the text. Copies of a text count once. Only hashes are
    joined and grouped; then the chosen texts are fetched.
    """
    keyed = docs.where(usable).select("doc_id", F.xxhash64("text").alias("h")).join(labels.where("label is not null"), "doc_id")
    chosen = keyed.groupBy("label", "h").agg(F.min("doc_id").alias("doc_id")).withColumn("part", F.pmod("h", F.lit(16)))
    # The first of each part hold the first of all, so a label's rows need not meet in one task.
    for group in (["label", "part"], ["label"]):
        chosen = chosen.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("h"))).where(F.col("place") <= count)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("h")).select("label", "h", "text").collect()
    return [(label, text) for (label, _), text in sorted({(row.label, row.h): row.text for row in rows}.items())]
