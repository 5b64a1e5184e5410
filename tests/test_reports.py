"""Text reports of a usual, a flat and a one-bar series, also as stored; stored layers outlive later runs."""

import datetime as dt
import os

from barforge.plans import cleaning, indicators
from barforge.plans.outputs import reports, write_reports
from barforge.schema import BAR_COLUMNS


def bars(spark, closes):
    rows = [(symbol, dt.datetime(2024, 1, 30) + dt.timedelta(days=i), c, c + 1.0, c - 1.0, c, 5.0)
            for symbol, series in closes.items() for i, c in enumerate(series)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double").select(*BAR_COLUMNS)


def test_reports_and_their_files(spark, tmp_path):
    out = reports(bars(spark, {"UP": [100.0, 110.0, 99.0, 120.0], "FLAT": [50.0] * 3, "ONE": [7.0]}), "today")
    text = {r["symbol"]: r["report"] for r in out.collect()}
    up = text["UP"].split("\n")
    assert up[0] == "UP: Uptrend, +20.00% in 4 bars"
    assert up[1] == "2024-01-30 to 2024-02-02; written today"
    assert "Extremes     -10.00% on 2024-02-01, +21.21% on 2024-02-02" in up
    assert [line.split() for line in up[-2:]] == [["January", "+10.000%"], ["February", "+5.606%"]]
    assert text["FLAT"].startswith("FLAT: Sideways / Range-bound, +0.00% in 3 bars")
    assert "now at n/a of it" in text["FLAT"]
    assert "Usual day    n/a (mean n/a), give or take n/a" in text["ONE"]
    assert not any("nul" in t or "NaN" in t for t in text.values())
    write_reports(out, str(tmp_path / "reports"))
    folder = tmp_path / "reports" / "symbol=UP"
    stored = [f for f in os.listdir(folder) if f.endswith(".txt")]
    assert (folder / stored[0]).read_text(encoding="utf-8") == text["UP"] + "\n"


def test_results_stay_readable_after_later_runs(spark, sf0001):
    first = cleaning.clean_bars(spark, sf0001)
    n = first.count()
    cleaning.clean_bars(spark, sf0001)
    indicators.all_indicators(spark, sf0001)
    assert len(first.collect()) == n
