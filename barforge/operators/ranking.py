"""Exact ranking of a table without sending it through one task.

``rank = 1 + number of rows with a strictly better value``. Values are cut
into value-range buckets at approximate quantiles (at most ``buckets - 1``
numbers, written into the plan); equal values always share a bucket. Counting the rows per bucket gives each bucket's offset, which is a
table of at most ``buckets`` rows and is broadcast. Rows are then ranked
inside their bucket only, in parallel across buckets. NULL values get a NULL
rank and are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.session import shared_dir


def rank_by(df: DataFrame, value: str, out: str, descending: bool = False, buckets: int = 256) -> DataFrame:
    """Add ``out``: the competition rank of ``value`` (1 = best), NULL for NULL values."""
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_v", F.col(value).cast("double") * F.lit(sign))
    probs = [i / buckets for i in range(1, buckets)]
    # At most ``buckets - 1`` cut points: fetched once and written into the plan as a literal.
    found = keyed.agg(F.percentile_approx("_v", probs, 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(found))]) if found else F.array().cast("array<double>")
    # Bucket = number of distinct cut points strictly below the value.
    with_cuts = keyed.withColumn(
        "_b", F.when(F.col("_v").isNotNull(), F.size(F.filter(cuts, lambda c: c < F.col("_v")))))
    # Read three times below: materialise once in the shared checkpoint folder.
    shared_dir(df.sparkSession)
    with_cuts = with_cuts.checkpoint(eager=True)
    sizes = with_cuts.where(F.col("_b").isNotNull()).groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: the running total needs no partitioning.
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    ranked = with_cuts.join(F.broadcast(offsets), "_b", "left")
    local = F.rank().over(Window.partitionBy("_b").orderBy("_v"))
    return (ranked.withColumn(out, F.when(F.col("_v").isNotNull(), (F.col("_off") + local).cast("int")))
            .drop("_v", "_b", "_off"))
