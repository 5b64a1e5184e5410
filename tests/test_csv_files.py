"""Vendor CSV files read into raw bars, and tables stored and loaded as CSV."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barforge.operators import cleaning as C
from barforge.plans.cleaning import clean_bar_files
from barforge.schema import CLEAN_BARS
from barforge.sources.csv_files import read_bar_csv, read_table_csv, write_table_csv

HEADER = "Date,Open,High,Low,Close,Volume\n"


def write_file(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "".join(line + "\n" for line in lines))
    return path


@pytest.fixture
def small_splits(spark):
    """Split files into many tiny pieces, as a large file is split on a cluster."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "2048")
    spark.conf.set(keys[1], "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_position_is_file_line_across_splits(spark, tmp_path, small_splits):
    start = dt.date(2000, 1, 1)
    for name, n in (("A.csv", 1500), ("B.csv", 700)):
        # Close holds the 0-based line number, so the expected position is close + 1.
        write_file(str(tmp_path), name, [f"{start + dt.timedelta(days=i)},1,2,0.5,{i},10" for i in range(n)])
    df = read_bar_csv(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 10
    rows = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("seq") != F.col("close") + 1).alias("wrong"),
                                    F.countDistinct("fetch_id").alias("files")).collect()
    assert {(r["symbol"], r["n"], r["wrong"], r["files"]) for r in rows} == {("A", 1500, 0, 1), ("B", 700, 0, 1)}


def test_cleaning_csv_matches_the_rules(spark, tmp_path):
    lines = [
        "2024-01-01,10,11,9,,5",          # leading gap: close never known before
        "2024-01-02,10,12,9,11,",         # kept, volume 0
        "not a date,1,1,1,1,1",           # bad date
        "2024-01-02,20,22,19,21,7",       # later copy of a date
        "2024-01-03,11,8,13,12,5",        # high below low
        "2024-01-05,14,16,13,15,5",       # kept
        "2024-01-04,12,16,11,nan,5",      # kept, close filled in file order
        " 2024-01-06 ,16,17,15,abc,5",    # unreadable close: filled like a missing one
    ]
    write_file(str(tmp_path), "GC=F.csv", lines)
    raw = read_bar_csv(spark, str(tmp_path / "GC=F.csv"))
    assert raw.select("symbol").distinct().first()[0] == "GC=F"
    out = C.clean_downloads(raw).orderBy("ts").collect()
    assert [(r["ts"].day, r["close"], r["volume"]) for r in out] == [
        (2, 11.0, 0.0), (4, 15.0, 5.0), (5, 15.0, 5.0), (6, 15.0, 5.0)]


def test_symbol_from_argument_or_column(spark, tmp_path):
    write_file(str(tmp_path / "a"), "x.csv", ["2024-01-01,1,2,0,1,1"])
    assert read_bar_csv(spark, str(tmp_path / "a"), symbol="ZZ").first()["symbol"] == "ZZ"
    write_file(str(tmp_path / "b"), "x.csv", ["2024-01-01,1,2,0,1,1,Q1", "2024-01-02,1,2,0,1,1,Q2"],
               header="Date,Open,High,Low,Close,Volume,Symbol\n")
    assert sorted(r["symbol"] for r in read_bar_csv(spark, str(tmp_path / "b")).collect()) == ["Q1", "Q2"]


def test_missing_header_names_every_missing_column(spark, tmp_path):
    write_file(str(tmp_path), "x.csv", ["2024-01-01,1,2,0"], header="Date,Open,High,Low\n")
    with pytest.raises(ValueError, match="Close, Volume"):
        read_bar_csv(spark, str(tmp_path))


def test_table_round_trip(spark, tmp_path):
    rows = [("X", dt.datetime(2024, 1, d), 1.0 + d, 2.5 + d, 0.25, 1.5 * d, 0.0 if d == 2 else 7.0, 3)
            for d in range(1, 6)] + [("Y,Z", dt.datetime(2023, 12, 31), 1e-9, 1e12, -3.0, 0.1, 1.0, 4)]
    df = spark.createDataFrame(rows, CLEAN_BARS)
    path = str(tmp_path / "clean")
    write_table_csv(df.repartition(3, "symbol"), path)
    back = read_table_csv(spark, path, CLEAN_BARS)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_clean_bar_files_takes_each_symbols_newest_file(spark, tmp_path, fmt):
    old = write_file(str(tmp_path / "in" / "2023"), "GOLD.csv", ["2024-01-01,1,2,0.5,1,1", "2024-01-02,1,2,0.5,1,1"])
    new = write_file(str(tmp_path / "in" / "2024"), "GOLD.csv", ["2024-01-02,5,6,4,5,9", "2024-01-02,7,8,6,7,9",
                                                                  "2024-01-03,,6,4,,"])
    write_file(str(tmp_path / "in" / "2024"), "OIL.csv", ["2024-01-05,3,4,2,3,1"])
    os.utime(old, (1_700_000_000, 1_700_000_000))
    os.utime(new, (1_800_000_000, 1_800_000_000))
    out = clean_bar_files(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), fmt=fmt)
    got = sorted((r["symbol"], r["ts"].day, r["open"], r["close"], r["volume"]) for r in out.collect())
    assert got == [("GOLD", 2, 5.0, 5.0, 9.0), ("GOLD", 3, 5.0, 5.0, 0.0), ("OIL", 5, 3.0, 3.0, 1.0)]


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    write_file(str(tmp_path), "A.csv", ["2024-01-01,1,4,0.5,2,10"])
    write_file(str(tmp_path), "B.csv", ['"2024-01-01","2","4","0.5","1","10","9"'],
               header='"Date","Close","High","Low","Open","Volume","Adj Close"\r\n')
    rows = {r["symbol"]: r for r in read_bar_csv(spark, str(tmp_path)).collect()}
    for r in rows.values():
        assert (r["bar_date"], r["open"], r["high"], r["low"], r["close"], r["volume"]) == (
            "2024-01-01", 1.0, 4.0, 0.5, 2.0, 10.0)
    assert (rows["A"]["adj_close"], rows["B"]["adj_close"]) == (None, 9.0)


def test_a_file_without_a_required_column_is_named(spark, tmp_path):
    write_file(str(tmp_path), "good.csv", ["2024-01-01,1,4,0.5,2,10"])
    write_file(str(tmp_path), "short.csv", ["2024-01-01,1,4,0.5,2"], header="Date,Open,High,Low,Close\n")
    with pytest.raises(ValueError, match="short.csv: Volume"):
        read_bar_csv(spark, str(tmp_path))
