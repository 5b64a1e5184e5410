"""Bar history: all successful downloads merged date by date.

For each (symbol, ts) the bar of the latest download holding that date wins:
greatest request time, ties to the greater fetch id. A date missing from a
newer download keeps its older bar. The merge is one grouped aggregate with
a ``max_by`` over the precedence key, so it shuffles once on (symbol, ts),
which spreads evenly, and combines partially before the shuffle.

Because the winner depends only on each row's own precedence key, merging
downloads one batch at a time, all at once, or the same downloads twice gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.cleaning import VALUE_COLUMNS, clean_downloads

HISTORY_COLUMNS = ("symbol", "ts", *VALUE_COLUMNS, "fetch_id")
# Stored history also keeps the winning download's request time, so a later
# merge can compare precedence without going back to the download log.
STORED_COLUMNS = (*HISTORY_COLUMNS, "requested_at")


def cleaned_with_precedence(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Clean rows of every download, each tagged with its download's request time."""
    stamps = downloads.select("fetch_id", "requested_at").dropDuplicates(["fetch_id"])
    return (clean_downloads(raw).join(stamps, "fetch_id", "left")
            .select(*STORED_COLUMNS))


def merge_bars(*frames: DataFrame) -> DataFrame:
    """Union stored and new bar rows and keep the winner of each (symbol, ts).

    Every input has the ``STORED_COLUMNS``; so has the result.
    """
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rank = F.struct(F.col("requested_at"), F.col("fetch_id"))
    payload = F.struct(*[F.col(c) for c in STORED_COLUMNS if c not in ("symbol", "ts")])
    won = (rows.groupBy("symbol", "ts")
           .agg(F.max_by(payload, rank).alias("w")))
    return won.select("symbol", "ts", *[F.col(f"w.{c}").alias(c) for c in STORED_COLUMNS
                                        if c not in ("symbol", "ts")])


def bar_history(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """One merged bar per (symbol, ts) over every download, with request time."""
    return merge_bars(cleaned_with_precedence(raw, downloads))


def select_range(history: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Bars of the given symbols with ``start <= ts < end``; None means no bound.

    Filtering before any indicator restarts its warm-up at the first selected
    bar, as asking the vendor for a shorter range would.
    """
    cond = F.lit(True)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return history.where(cond)
