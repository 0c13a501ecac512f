"""How many intervals of one owner run at once, found by a sweep over time that is cut into slices.

Within a slice, each start counts one up and each end one down. How many intervals run when a slice
begins is the sum of all steps before it, and is added last: it moves the whole slice up, and changes
neither where its highest and lowest levels are nor how long they last. So an owner with very many
intervals is swept by as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.times import parse_datetime


def event_intervals(triples: DataFrame) -> DataFrame:
    """``event, start, end`` from the earliest valid start to the latest valid end of each event.

    Events that lack either, or end no later than they start, are left out.
    """
    times = triples.where(F.col("predicate").isin("starts", "ends")).withColumn("time", parse_datetime(F.col("object")))
    spans = times.groupBy(F.col("subject").alias("event")).agg(
        F.min(F.when(F.col("predicate") == "starts", F.col("time"))).alias("start"),
        F.max(F.when(F.col("predicate") == "ends", F.col("time"))).alias("end"))
    return spans.where(F.col("end") > F.col("start"))


def overlaps(intervals: DataFrame, owner: str, slice_hours: int = 24) -> DataFrame:
    """Count, total running time and greatest overlap of each owner's ``start`` to ``end`` intervals.

    Returns ``owner, n_intervals, busy_hours, most_at_once, busiest_from``. An interval runs up to, not
    including, its end, which must be later than its start. ``busiest_from`` is the earliest time at
    which the most intervals run. ``slice_hours`` changes how the work is spread, not the result.
    """
    length = slice_hours * 3_600_000_000
    steps = intervals.select(owner, F.inline(F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("step")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("step")))))
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    steps = steps.withColumn("at", at).withColumn("slice", F.floor(F.col("at") / F.lit(length)))
    begin = F.col("slice") * length
    piece = Window.partitionBy(owner, "slice")
    # Steps at one time are counted together: an ordered window takes in all rows of the same time.
    levels = (steps.withColumn("level", F.sum("step").over(piece.orderBy("at")))
              .withColumn("lasts", F.lead("at").over(piece.orderBy("at")))
              .withColumn("lasts", F.coalesce("lasts", begin + length) - F.col("at"))
              .withColumn("lowest", F.least(F.lit(0), F.min("level").over(piece))))
    slices = levels.groupBy(owner, "slice").agg(
        F.count_if(F.col("step") > 0).alias("n_starts"), F.sum("step").alias("steps"),
        F.max(F.struct("level", (-F.col("at")).alias("first"), "time")).alias("peak"), F.first("lowest").alias("lowest"),
        # Before its first step, a slice is at level 0.
        (F.sum(F.when(F.col("level") == F.col("lowest"), F.col("lasts")).otherwise(0))
         + F.when(F.first("lowest") == 0, F.min("at") - F.first("slice") * length).otherwise(0)).alias("lowest_lasts"))
    in_order = Window.partitionBy(owner).orderBy("slice")
    slices = (slices.withColumn("after", F.sum("steps").over(in_order)).withColumn("before", F.col("after") - F.col("steps"))
              .withColumn("empty", F.coalesce(F.lead("slice").over(in_order) - F.col("slice") - 1, F.lit(0))))
    idle = F.when(F.col("before") + F.col("lowest") == 0, F.col("lowest_lasts")).otherwise(0)
    busy = length - idle + F.when(F.col("after") > 0, F.col("empty") * length).otherwise(0)
    peak = F.struct((F.col("before") + F.col("peak.level")).alias("level"), "peak.first", "peak.time")
    return slices.groupBy(owner).agg(F.sum("n_starts").alias("n"), F.sum(busy).alias("busy"), F.max(peak).alias("peak")).select(
        owner, F.col("n").alias("n_intervals"), (F.col("busy") / F.lit(3_600_000_000.0)).alias("busy_hours"),
        F.col("peak.level").alias("most_at_once"), F.col("peak.time").alias("busiest_from"))


def host_workload(triples: DataFrame, slice_hours: int = 24) -> DataFrame:
    """``person, n_events, busy_hours, most_at_once, busiest_from`` of everyone who hosts an event of known length.

    Two or more events at once are a double booking. Repeated statements count once; a host needs no name.
    """
    hosts = triples.where(F.col("predicate") == "hosts").select(F.col("subject").alias("person"), F.col("object").alias("event"))
    # Repeats go after the join, which has already brought the rows of an event together.
    booked = hosts.join(event_intervals(triples), "event").distinct()
    return overlaps(booked, "person", slice_hours).withColumnRenamed("n_intervals", "n_events")
