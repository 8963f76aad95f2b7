"""Mixing sources to target weights, as weighted fair queueing does.

Every source is a queue of its documents in shuffled order, served again from
the start when it ends.  A document's virtual finish time is the running total
of its source's words up to its end, divided by the source's target.  Taking
documents in the order of these times keeps all sources near their shares at
every point of the mix.

The targets add up to the budget, so the budget is used up exactly at virtual
time 1: what would begin later is never taken, and a document that is being
served at that moment is taken up to there.

The order of the mix is a range sort by finish time.  Running totals are added
up over ranges first and within each range then, so no task holds a whole
source or the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.plans.workspace import written_once

#: Ranges that a source, and the mix, is sorted in: a power of two.
RANGES = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words of a text: what white space (ASCII) separates; 0 for null."""
    marks = F.regexp_replace(F.rtrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def with_running_total(rows: DataFrame, group: str, place: str, order: list[str], size: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``size`` over all earlier rows of their ``group``.

    ``place`` numbers the range that a row lies in and rises with ``order``."""
    ranges = rows.groupBy(F.col(group).alias("_group"), F.col(place).alias("_place")).agg(F.sum(size).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    before = Window.partitionBy(group, place).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    here = rows[group].eqNullSafe(ranges["_group"]) & (rows[place] == ranges["_place"])
    total = F.col("_n") + F.coalesce(F.sum(size).over(before), F.lit(0))
    return rows.join(ranges, here).withColumn(name, total).drop("_group", "_place", "_n")


def shared_out(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` (weight, source_size) with the ``target`` of each.

    The targets share the sum of all sizes by weight.  None exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    Sources are ordered by how soon a rising level reaches their limit, so the
    highest level that leaves no excess follows from running sums."""
    limit = most * F.col("source_size")
    soonest = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(soonest), F.lit(0))
    weights = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(soonest), F.lit(0))
    levels = sources.withColumn("_level", left / weights)
    target = F.least(limit.cast("double"), F.col("weight") * F.max("_level").over(all_rows))
    return levels.withColumn("target", target).drop("_level")


def mixed(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix: one row per document and time that it is taken.

    ``taken`` is how many words are taken, and ``at`` how many words of the
    mix come before them; sorted by ``at``, the rows are in training order.  A
    document that is never taken has one row with 0 words and a null ``at``.
    ``row`` tells documents apart, ``size`` is the document's number of words,
    ``source_size`` and ``target`` are those of its source.

    Sources, in the order of their names with null last, have the ``weights``
    in turn.  The mix has as many words as the documents, and no document is
    taken more than ``most`` times.  A null or blank text has no words and is
    never taken.  Rows that repeat a doc_id are separate documents.  Other
    columns are ignored.
    """
    turn = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"), turn.alias("turn")
    )
    sized = written_once(sized.withColumn("range", F.shiftright("turn", 52)), "document_sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = shared_out(sources, most).select(F.col("source").alias("_source"), "source_size", "target")

    queued = with_running_total(sized, "source", "range", ["turn", "doc_id", "size"], "size", "begin")
    served = queued.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    begin = F.col("time") * F.col("source_size") + F.col("begin")
    taken = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - begin))
    finish = F.least(F.try_divide(begin + F.col("size"), F.col("target")), F.lit(1.0))
    served = served.select("row", "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), finish.alias("finish"), begin.alias("begin"), "time")
    served = served.where("taken > 0 OR time = 0")
    # Documents that are not taken have no place in the order; they are spread over ranges behind it.
    behind = RANGES + 1 + F.pmod("row", F.lit(RANGES))
    served = served.withColumn("range", F.when(F.col("taken") > 0, F.floor(F.col("finish") * RANGES)).otherwise(behind))
    mix = with_running_total(served.withColumn("mix", F.lit(0)), "mix", "range", ["finish", "source", "begin"], "taken", "at")
    at = F.when(F.col("taken") > 0, F.col("at"))
    return mix.select("row", "doc_id", "source", "size", "source_size", "target", "taken", at.alias("at"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes, and where the first of them come."""
    mix = mixed(spark.read.parquet(f"{tables}/documents.parquet"))
    return (
        mix.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), F.min("at").alias("first_at"))
        .drop("row")
    )
