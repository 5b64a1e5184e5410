"""Statistics on made-up bars, including ties, empty months and degenerate series."""

import datetime as dt

from barforge.operators import stats as S
from tests.helpers import BAR_SCHEMA, bars


def returns_frame(spark, rs, symbol="X"):
    """Bars whose daily returns are exactly ``rs`` (closes compound from 100)."""
    closes, c = [100.0], 100.0
    for r in rs:
        c = c * (1 + r)
        closes.append(c)
    return bars(spark, closes, symbol)


def test_moments_of_1_2_4_10(spark):
    df = spark.createDataFrame([("X", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), v)
                                for i, v in enumerate([1.0, 2.0, 4.0, 10.0])],
                               "symbol string, ts timestamp_ntz, daily_return double")
    row = S.return_stats(df).first()
    assert row["median_return"] == 3.0
    assert round(row["std_dev"], 6) == 4.031129
    assert round(row["skewness"], 6) == 0.848321
    assert round(row["kurtosis"], 6) == -0.929231


def test_flat_series_has_no_shape(spark):
    row = S.return_stats(bars(spark, [5.0] * 10)).first()
    assert row["std_dev"] == 0.0 and row["skewness"] is None and row["kurtosis"] is None


def test_single_bar_and_zero_close(spark):
    one = S.market_stats(bars(spark, [10.0])).first()
    assert one["largest_gain_pct"] is None and one["largest_gain_date"] is None
    zero = S.return_stats(bars(spark, [0.0, 1.0, 2.0])).first()
    assert zero["max_return"] == 1.0


def test_ties_go_to_earliest(spark):
    df = bars(spark, [100.0, 110.0, 100.0, 110.0])
    row = S.market_stats(df).first()
    assert row["largest_gain_date"] == dt.datetime(2024, 1, 2)


def test_trend_threshold_is_strict(spark):
    for last, label in ((105.0, "Sideways / Range-bound"), (95.0, "Sideways / Range-bound"),
                        (105.5, "Uptrend"), (94.0, "Downtrend")):
        row = S.overall_trend(bars(spark, [100.0, 101.0, last])).first()
        assert row["trend"] == label


def test_empty_month_is_zero(spark):
    rows = [("X", dt.datetime(2024, 1, 30), 1.0, 1.0, 1.0, 100.0, 1.0),
            ("X", dt.datetime(2024, 1, 31), 1.0, 1.0, 1.0, 110.0, 1.0),
            ("X", dt.datetime(2024, 3, 1), 1.0, 1.0, 1.0, 121.0, 1.0)]
    out = S.monthly_returns(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("month_end").collect()
    assert [(r["month_end"].month, round(r["monthly_return_pct"], 6), r["is_gain"]) for r in out] == \
        [(1, 10.0, True), (2, 0.0, True), (3, 10.0, True)]


def test_best_worst_month_ties_to_earlier(spark):
    rows = [("X", 1, "January", 0.1), ("X", 3, "March", 0.1), ("X", 2, "February", -0.2),
            ("X", 4, "April", -0.2), ("X", 5, "May", None)]
    df = spark.createDataFrame(rows, "symbol string, month int, month_name string, avg_return double")
    row = S.best_worst_month(df).first()
    assert (row["strongest_month"], row["weakest_month"]) == ("January", "February")


def test_histogram_counts_every_return(spark):
    df = returns_frame(spark, [0.01, -0.02, 0.03, 0.0, 0.03, -0.01])
    out = S.return_histogram(df, bins=4).orderBy("bin").collect()
    assert len(out) == 4 and sum(r["count"] for r in out) == 6
    assert out[-1]["count"] >= 2


def test_histogram_constant_returns(spark):
    out = S.return_histogram(bars(spark, [1.0, 1.0, 1.0]), bins=3).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 0, 0]


def test_interleaved_symbols_match_alone(spark):
    a = returns_frame(spark, [0.01, -0.02, 0.03, 0.005], "A")
    b = returns_frame(spark, [0.2, -0.1, 0.05], "B")
    both = {r["symbol"]: r.asDict() for r in S.full_analysis(a.unionByName(b)).collect()}
    alone = S.full_analysis(a).first().asDict()
    assert both["A"] == alone


def test_weekday_names(spark):
    out = S.returns_by_weekday(bars(spark, range(1, 15))).orderBy("weekday").collect()
    assert [r["weekday_name"] for r in out] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                                "Saturday", "Sunday"]
