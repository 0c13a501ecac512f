"""A blocked Bloom filter built and asked with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32,768 blocks of four 64-bit words: 1 MB however many entries there are. A filter with more entries
# lets more rows through to the exact join behind it and changes no result.
BLOCKS = 1 << 15
WORDS = 4


def bloom_filter(entries: DataFrame) -> DataFrame:
    """One row with ``words``: the filter of column ``entry`` as an array of longs of fixed length.

    An entry sets one bit in each word of its block.
    """
    bits = entries.select(F.xxhash64("entry").alias("h"), F.explode(F.sequence(F.lit(0), F.lit(WORDS - 1))).alias("j"))
    bits = bits.select(F.expr(f"pmod(h, {BLOCKS}) * {WORDS} + j").alias("slot"),
                       F.expr("shiftleft(1L, cast(shiftright(h, 16 + 6 * j) & 63 as int))").alias("bit"))
    words = bits.groupBy("slot").agg(F.bit_or("bit").alias("word"))
    every = entries.sparkSession.range(BLOCKS * WORDS).withColumnRenamed("id", "slot").join(words, "slot", "left")
    return every.agg(F.expr("transform(sort_array(collect_list(struct(slot, coalesce(word, 0L) as word))), w -> w.word)").alias("words"))


def possible(entry: Column, words: Column) -> Column:
    """Whether the filter may hold an entry; false means that it surely does not."""
    held = F.lit(True)
    for j in range(WORDS):
        slot = (F.pmod(F.xxhash64(entry), F.lit(BLOCKS)) * WORDS + j).cast("int")
        place = F.shiftright(F.xxhash64(entry), 16 + 6 * j).bitwiseAND(F.lit(63)).cast("int")
        held = held & (F.get(words, slot).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), place)) != 0)
    return held
