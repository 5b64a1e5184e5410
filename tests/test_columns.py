from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barforge.functions.columns import date_text, number, parse_vendor_date, utc_date, utc_start
from barforge.operators.outputs import _number


def test_vendor_dates_lose_all_surrounding_white_space(spark):
    rows = [("\t2024-01-02\n",), (" 2024-01-02 00:00:00 ",), ("2024-01 -02",), (None,)]
    found = spark.createDataFrame(rows, "d string").select(parse_vendor_date("d").alias("d")).collect()
    assert [r.d for r in found] == [datetime(2024, 1, 2), datetime(2024, 1, 2), None, None]


def test_missing_numbers_print_as_not_available(spark):
    x = F.lit(None).cast("double")
    row = spark.range(1).select(_number(x, 2), _number(x, 1, sign=True), _number(F.lit(1.234), 2),
                                _number(F.lit(2.0), 1, sign=True)).first()
    assert tuple(row) == ("n/a", "n/a", "1.23", "+2.0")


def test_dates_are_read_in_the_form_of_their_row(spark):
    rows = [("31/12/2019", "DD/MM/YYYY", "2019-12-31"), ("12/31/2019", "DD/MM/YYYY", None), ("1/12/2019", "DD/MM/YYYY", None),
            (" 20240229\n", "YYYYMMDD", "2024-02-29"), ("20230229", "YYYYMMDD", None), ("202402290", "YYYYMMDD", None),
            ("2024-02-29", None, "2024-02-29"), ("2024-02-29 00:00:00", None, None), ("29.02.2024", "DD.MM.YYYY", "2024-02-29"),
            ("29x02.2024", "DD.MM.YYYY", None), ("on 02-29 in 2024", "on MM-DD in YYYY", "2024-02-29"),
            ("02/29", "MM/DD", None), ("", "YYYYMMDD", None), (None, "YYYYMMDD", None), ("٢٠٢٤0229", "YYYYMMDD", None)]
    found = spark.createDataFrame(rows, "d string, f string, want string").select(
        date_text("d", F.col("f")).alias("found"), "want").collect()
    assert [r.found for r in found] == [r.want for r in found]


def test_numbers_of_text(spark):
    rows = [("1.5", 1.5), (" -2 ", -2.0), (".5e1", 5.0), ("1,5", None), ("1d", None), ("NaN", None), ("N/A", None), ("", None)]
    found = spark.createDataFrame(rows, "t string, want double").select(number("t").alias("found"), "want").collect()
    assert [r.found for r in found] == [r.want for r in found]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_utc_units_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        t = F.timestamp_micros(F.lit(1_709_510_399_999_999))  # Sunday 2024-03-03 23:59:59.999999 UTC
        row = spark.range(1).select(*[F.unix_seconds(utc_start(t, u)) for u in ("hour", "day", "week")],
                                    utc_date(t).cast("string"), F.unix_seconds(utc_start(F.timestamp_seconds(F.lit(-1)), "hour"))).first()
        assert tuple(row) == (1_709_506_800, 1_709_424_000, 1_708_905_600, "2024-03-03", -3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
