"""Other vendors' CSV files against a plain reading of them with Python's csv module."""

import csv
import datetime as dt
import io
import math
import random

from barforge.operators import cleaning as C
from barforge.plans import cleaning
from barforge.plans.layers import layer_path, read_newest
from barforge.sources.tables import read_vendor_files
from barforge.sources.vendor_files import file_bars, rejected_files

REQUIRED = ["Date", "Open", "High", "Low", "Close", "Volume"]


def plain_bars(content, date_format):
    """(date, open, high, low, close, volume) of every valid bar, or None for a file that lacks a column."""
    lines = list(csv.reader(io.StringIO(content, newline="")))
    header = lines[0] if lines else []
    if set(REQUIRED) - set(header):
        return None
    form = (date_format or "YYYY-MM-DD").replace("YYYY", "%Y").replace("MM", "%m").replace("DD", "%d")

    def value(text):
        try:
            x = float(text)
            return None if math.isnan(x) else x
        except ValueError:
            return None

    seen, last, bars = set(), [None] * 4, []
    for line in lines[1:]:
        row = dict(zip(header, line))
        text = row.get("Date", "").strip()
        try:
            day = dt.datetime.strptime(text, form)
        except ValueError:
            continue
        if day.strftime(form) != text or day in seen:
            continue
        seen.add(day)
        last = [value(row.get(c, "")) if value(row.get(c, "")) is not None else old
                for c, old in zip(("Open", "High", "Low", "Close"), last)]
        if None not in last and last[1] >= last[2]:
            bars.append((day, *last, value(row.get("Volume", "")) or 0.0))
    return bars


def test_import_equals_a_plain_reading(spark, sf001):
    found = {}
    for r in cleaning.import_vendor_files(spark, sf001).collect():
        found.setdefault(r.file_id, set()).add((r.ts, r.open, r.high, r.low, r.close, r.volume))
    files = read_vendor_files(spark, sf001).collect()
    wanted = {f.file_id: plain_bars(f.content, f.date_format) for f in files}
    assert found == {i: set(bars) for i, bars in wanted.items() if bars}
    rejected = read_newest(spark, layer_path(spark, sf001, "import_vendor_files", "vendor_bars"), "rejected_files").collect()
    assert {r.file_id for r in rejected} == {i for i, bars in wanted.items() if bars is None}
    assert len({f.date_format for f in files}) > 3 and len(found) > 5


def test_column_order_changes_nothing_and_odd_files_are_told_apart(spark):
    """Made-up files: quotes with commas and line ends of both kinds, 100 columns, missing names, no text."""
    rows = [["01/02/2024", "1.5", "2", "1", "1.75", "10"], ["02/02/2024", "", "3", "N/A", "2.5", "null"],
            ["30/02/2024", "1", "1", "1", "1", "1"], ["01/02/2024", "9", "9", "9", "9", "9"], ["03/02/2024", "1", "1", "2", "1", "1"]]
    files, rng = [], random.Random(3)
    for i in range(8):
        names = REQUIRED + ([f"extra {k}, \"{k}\"" for k in range(94)] if i % 2 else [])
        order = rng.sample(range(len(names)), len(names))
        out = io.StringIO()
        write = csv.writer(out, quoting=csv.QUOTE_ALL if i % 3 == 0 else csv.QUOTE_MINIMAL,
                           lineterminator="\r\n" if i % 4 < 2 else "\n")
        for line in [names, *[r + ["x, y"] * (len(names) - 6) for r in rows]]:
            write.writerow([line[k] for k in order])
        files.append((i, "X", None, "DD/MM/YYYY", ("\ufeff" if i == 5 else "") + out.getvalue()))
    files += [(8, "X", None, None, ""), (9, "X", None, None, "Date,Open,High,Low,close,Volume\n2024-01-01,1,1,1,1,1"),
              (10, "X", None, None, "Date,Open,High,Low,Close,Volume"), (11, "X", None, None, None)]
    files = spark.createDataFrame(files, "file_id long, symbol string, received_at timestamp, date_format string, content string")
    bars = {}
    for r in C.clean_downloads(file_bars(files)).orderBy("ts").collect():
        bars.setdefault(r.fetch_id, []).append((r.ts.day, r.open, r.high, r.low, r.close, r.volume))
    assert bars == {i: [(1, 1.5, 2.0, 1.0, 1.75, 10.0), (2, 1.5, 3.0, 1.0, 2.5, 0.0)] for i in range(8)}
    missing = {r.file_id: r.missing for r in rejected_files(files).collect()}
    assert missing == {8: REQUIRED, 9: ["Close"], 11: REQUIRED}
