"""Results do not depend on row order, partitioning, other symbols or later bars."""

from pyspark.sql import functions as F

from barforge.operators import indicators as I
from barforge.plans.indicators import _bars


def _sorted(df):
    return [tuple(r) for r in df.orderBy("symbol", "ts").collect()]


def _close(a, b):
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)


def test_order_and_partitioning_do_not_matter(spark, sf0001):
    base = _bars(spark, sf0001).cache()
    ref = _sorted(I.all_indicators(base))
    shuffled = base.orderBy(F.rand(7)).repartition(13)
    _close(ref, _sorted(I.all_indicators(shuffled)))
    _close(ref, _sorted(I.all_indicators(base.coalesce(1))))
    base.unpersist()


def test_symbol_alone_equals_symbol_among_others(spark, sf0001):
    base = _bars(spark, sf0001).cache()
    sym = base.select("symbol").orderBy("symbol").first()["symbol"]
    alone = _sorted(I.all_indicators(base.where(F.col("symbol") == sym)))
    among = _sorted(I.all_indicators(base).where(F.col("symbol") == sym))
    _close(alone, among)
    base.unpersist()


def test_appending_bars_keeps_earlier_rows(spark, sf0001):
    base = _bars(spark, sf0001).cache()
    cut = F.lit("2023-06-30").cast("timestamp_ntz")
    early = _sorted(I.all_indicators(base.where(F.col("ts") <= cut)))
    full = _sorted(I.all_indicators(base).where(F.col("ts") <= cut))
    _close(early, full)
    base.unpersist()
