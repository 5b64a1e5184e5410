"""Cleaning rules on small vendor files built in the test, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barforge.operators import cleaning as C
from barforge.operators import history as H
from barforge.schema import RAW_BARS, REQUIRED_BAR_COLUMNS, require_columns

NAN = float("nan")


def raw(spark, rows, fetch_id=1, symbol="X"):
    data = [(fetch_id, seq, symbol, d, o, h, lo, c, c, v) for seq, (d, o, h, lo, c, v) in enumerate(rows)]
    return spark.createDataFrame(data, RAW_BARS)


FILE = [
    ("2024-01-01", 10.0, 11.0, 9.0, None, 5.0),    # leading gap: close never known before
    ("2024-01-02", 10.0, 12.0, 9.0, 11.0, None),   # kept, volume 0
    ("not a date", 1.0, 1.0, 1.0, 1.0, 1.0),       # bad date
    ("2024-01-02", 20.0, 22.0, 19.0, 21.0, 7.0),   # later copy of a date
    ("2024-01-03", 11.0, 8.0, 13.0, 12.0, 5.0),    # high below low
    ("2024-01-05", 14.0, 16.0, 13.0, 15.0, 5.0),   # kept
    ("2024-01-04", 12.0, 16.0, 11.0, NAN, 5.0),    # kept, close filled in file order
]


def test_clean_rules_in_order(spark):
    out = C.clean_downloads(raw(spark, FILE)).orderBy("ts").collect()
    assert [(r["ts"].day, r["close"], r["volume"]) for r in out] == [(2, 11.0, 0.0), (4, 15.0, 5.0), (5, 15.0, 5.0)]


def test_fates_and_audit_law(spark):
    fates = {r["seq"]: r["fate"] for r in C.classify_rows(raw(spark, FILE)).collect()}
    assert fates == {0: "incomplete", 1: "kept", 2: "bad_date", 3: "duplicate", 4: "inverted",
                     5: "kept", 6: "kept"}
    a = C.cleaning_audit(raw(spark, FILE)).first()
    assert (a["rows_in"], a["bad_dates"], a["duplicates"], a["incomplete_dropped"], a["inverted_dropped"],
            a["rows_out"], a["missing_before"], a["missing_after"]) == (7, 1, 1, 1, 1, 3, 3, 0)
    q = {r["seq"]: r["reason"] for r in C.quarantine(raw(spark, FILE)).collect()}
    assert q == {0: "incomplete", 2: "bad_date", 3: "duplicate", 4: "inverted"}


def test_date_rule(spark):
    texts = ["2024-02-29", "2023-02-29", "2026-13-45", " 2024-01-02 ", "2024-01-03 00:00:00",
             "2024-01-04 01:00:00", "31/12/2019", "", "N/A", None, "2024-1-05"]
    rows = [(t, 1.0, 1.0, 1.0, 1.0, 1.0) for t in texts]
    got = sorted(r["ts"] for r in C.parse_bar_dates(raw(spark, rows)).collect())
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 29)]


def test_first_copy_wins_even_if_incomplete(spark):
    rows = [("2024-01-01", 1.0, 2.0, 0.5, 1.5, 1.0), ("2024-01-02", None, None, None, None, None),
            ("2024-01-02", 9.0, 9.0, 9.0, 9.0, 9.0)]
    out = C.clean_downloads(raw(spark, rows)).orderBy("ts").collect()
    assert [r["close"] for r in out] == [1.5, 1.5]


def test_missing_required_columns_raise(spark):
    df = spark.createDataFrame([(1, 2)], "Date int, Open int")
    with pytest.raises(ValueError, match="Missing required column"):
        require_columns(df, REQUIRED_BAR_COLUMNS)


def test_latest_download_per_symbol(spark):
    downloads = spark.createDataFrame(
        [(1, "X", dt.datetime(2026, 1, 1), "ok"), (2, "X", dt.datetime(2026, 1, 2), "ok"),
         (3, "X", dt.datetime(2026, 1, 3), "failed"), (4, "Y", dt.datetime(2026, 1, 1), "ok"),
         (5, "Y", dt.datetime(2026, 1, 1), "ok")],
        "fetch_id long, symbol string, requested_at timestamp, status string")
    got = {r["symbol"]: r["fetch_id"] for r in C.latest_downloads(downloads).collect()}
    assert got == {"X": 2, "Y": 5}


def _history_inputs(spark):
    one = raw(spark, [("2024-01-01", 1.0, 2.0, 0.5, 1.0, 1.0), ("2024-01-02", 1.0, 2.0, 0.5, 1.1, 1.0)], 1)
    two = raw(spark, [("2024-01-02", 1.0, 2.0, 0.5, 2.2, 1.0), ("2024-01-03", 1.0, 2.0, 0.5, 2.3, 1.0)], 2)
    downloads = spark.createDataFrame(
        [(1, "X", dt.datetime(2026, 1, 1)), (2, "X", dt.datetime(2026, 1, 2))],
        "fetch_id long, symbol string, requested_at timestamp")
    return one, two, downloads


def test_history_merge_laws(spark):
    one, two, downloads = _history_inputs(spark)
    at_once = H.bar_history(one.unionByName(two), downloads)
    stepwise = H.merge_bars(H.cleaned_with_precedence(one, downloads))
    stepwise = H.merge_bars(stepwise, H.cleaned_with_precedence(two, downloads))
    reversed_ = H.merge_bars(H.cleaned_with_precedence(two, downloads))
    reversed_ = H.merge_bars(reversed_, H.cleaned_with_precedence(one, downloads))
    again = H.merge_bars(at_once, H.cleaned_with_precedence(one.unionByName(two), downloads))
    expect = [(1, 1.0), (2, 2.2), (3, 2.3)]
    for frame in (at_once, stepwise, reversed_, again):
        assert [(r["ts"].day, r["close"]) for r in frame.orderBy("ts").collect()] == expect


def test_nan_prices_become_null(spark):
    out = C.parse_bar_dates(raw(spark, [("2024-01-01", NAN, 1.0, 1.0, NAN, NAN)])).first()
    assert out["open"] is None and out["close"] is None and out["volume"] is None
    assert out["high"] == 1.0


def test_clean_layer_is_unique_per_symbol_date(spark, sf001):
    from barforge.plans.cleaning import clean_bars_frame

    df = clean_bars_frame(spark, sf001)
    assert df.count() == df.select("symbol", "ts").distinct().count()
    assert df.where(F.col("high") < F.col("low")).count() == 0
