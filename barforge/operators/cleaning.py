"""Cleaning of vendor bar files into valid daily bars.

Each download is cleaned on its own, by four rules applied in this order:

1. the date rule: the date text must name a real calendar day;
2. the first row of each date in file order (``seq``) stays, later ones go;
3. missing prices take the last known value of their column in file order,
   missing volume becomes 0, and rows still lacking a price go;
4. bars whose high is below their low go.

``classify_rows`` computes the fate of every raw row in one pass, so that the
clean bars, the audit counts and the quarantine all come from the same plan.
The pass shuffles once, on ``fetch_id``: both windows (per date and per file)
are clustered by it, so Spark adds no second exchange. A download holds one
symbol's date range, so each group stays bounded however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import nan_to_null, parse_vendor_date
from barforge.schema import PRICE_COLUMNS

KEPT = "kept"
BAD_DATE = "bad_date"
DUPLICATE = "duplicate"
INCOMPLETE = "incomplete"
INVERTED = "inverted"

VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def parse_bar_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date text is readable, with ``ts`` at midnight and NaN as NULL."""
    return (raw
            .withColumn("ts", parse_vendor_date("bar_date"))
            .where(F.col("ts").isNotNull())
            .select("fetch_id", "seq", "symbol", "ts",
                    *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS]))


def dedup_first(parsed: DataFrame, file_key: str = "fetch_id", order: str = "seq") -> DataFrame:
    """Keep the first row of each date within each file, by file order.

    The earliest row wins even when a later copy is more complete, which is
    what "first" means for a vendor file.
    """
    w = Window.partitionBy(file_key, "ts").orderBy(order)
    return (parsed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def forward_fill(deduped: DataFrame, file_key: str = "fetch_id", order: str = "seq") -> DataFrame:
    """Fill prices from the last known value in file order; volume 0; drop unfillable rows."""
    w = Window.partitionBy(file_key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = deduped.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in PRICE_COLUMNS})
    filled = filled.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))
    return filled.dropna(subset=list(PRICE_COLUMNS))


def drop_inverted(df: DataFrame) -> DataFrame:
    """Drop bars whose high lies below their low; open and close are not range-checked."""
    return df.where(F.col("high") >= F.col("low"))


def _any_null(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def classify_rows(raw: DataFrame, file_key: str = "fetch_id", order: str = "seq",
                  cluster_by: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Every raw row with its fate under the four cleaning rules.

    ``cluster_by`` names columns that a file's rows share (such as
    ``symbol``). The rows are then partitioned by those columns instead of
    the file key, so a later step keyed by them (per-symbol windows, the
    indicator kernel) reuses this one exchange. It deals the rows over
    ``partitions`` tasks, or as many as the session is set to.

    Adds ``ts``, ``fate`` (``kept``, ``bad_date``, ``duplicate``,
    ``incomplete`` or ``inverted``), ``missing_cells`` (NULL or NaN cells of
    a row that survives the duplicate step) and the five values as they stand
    after the fill (``f_open`` ... ``f_volume``). Values of rows that never
    reach the fill step are the stored ones, with NaN as NULL.
    """
    part = list(cluster_by) or [file_key]
    files = [*cluster_by, file_key]
    base = (raw.repartition(*([partitions] if partitions else []), *part)
            .withColumn("ts", parse_vendor_date("bar_date"))
            .withColumns({f"s_{c}": nan_to_null(c) for c in VALUE_COLUMNS}))
    by_date = Window.partitionBy(*files, "ts").orderBy(order)
    base = base.withColumn(
        "_fate0",
        F.when(F.col("ts").isNull(), F.lit(BAD_DATE))
         .when(F.row_number().over(by_date) > 1, F.lit(DUPLICATE)))
    candidate = F.col("_fate0").isNull()
    running = Window.partitionBy(*files).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # Only rows that survive the first two rules may donate a value.
    fills = {f"f_{c}": F.when(candidate, F.last(F.when(candidate, F.col(f"s_{c}")), ignorenulls=True)
                              .over(running)).otherwise(F.col(f"s_{c}"))
             for c in PRICE_COLUMNS}
    fills["f_volume"] = F.when(candidate, F.coalesce(F.col("s_volume"), F.lit(0.0))).otherwise(F.col("s_volume"))
    out = base.withColumns(fills)
    missing = sum((F.col(f"s_{c}").isNull().cast("int") for c in VALUE_COLUMNS), F.lit(0))
    incomplete = _any_null([f"f_{c}" for c in PRICE_COLUMNS])
    fate = (F.when(~candidate, F.col("_fate0"))
             .when(incomplete, F.lit(INCOMPLETE))
             .when(F.col("f_high") < F.col("f_low"), F.lit(INVERTED))
             .otherwise(F.lit(KEPT)))
    return (out.withColumn("missing_cells", F.when(candidate, missing).otherwise(F.lit(0)))
               .withColumn("fate", fate).drop("_fate0"))


def clean_downloads(raw: DataFrame, cluster_by: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """The kept rows of every download, each cleaned on its own.

    Columns: fetch_id, seq, symbol, ts, open, high, low, close, volume.
    """
    return (classify_rows(raw, cluster_by=cluster_by, partitions=partitions).where(F.col("fate") == KEPT)
            .select("fetch_id", "seq", "symbol", "ts",
                    *[F.col(f"f_{c}").alias(c) for c in VALUE_COLUMNS]))


def latest_downloads(downloads: DataFrame) -> DataFrame:
    """Each symbol's latest successful download: greatest request time, then fetch id.

    One row per symbol with ``symbol`` and ``fetch_id``; the download log has
    one row per request, so this aggregate is small.
    """
    ok = downloads.where(F.col("status") == "ok")
    return (ok.groupBy("symbol")
              .agg(F.max_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("fetch_id")))


def clean_bars(raw: DataFrame, downloads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Clean bars of each symbol's latest download: one valid bar per (symbol, ts).

    Columns: symbol, ts, open, high, low, close, volume, fetch_id.
    """
    latest = latest_downloads(downloads).select("fetch_id")
    picked = raw.join(latest, "fetch_id", "left_semi")
    # One download per symbol: partition by symbol so per-symbol work after
    # cleaning needs no second exchange.
    return (clean_downloads(picked, cluster_by=("symbol",), partitions=partitions)
            .select("symbol", "ts", *VALUE_COLUMNS, "fetch_id"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per download, how many rows each cleaning rule dropped or repaired.

    ``rows_in`` always equals the four drop counts plus ``rows_out``.
    """
    fates = classify_rows(raw)
    kept = F.col("fate") == KEPT
    after_fill = sum((F.col(f"f_{c}").isNull().cast("long") for c in VALUE_COLUMNS), F.lit(0))
    return (fates.groupBy("fetch_id")
            .agg(F.first("symbol", ignorenulls=True).alias("symbol"),
                 F.count(F.lit(1)).alias("rows_in"),
                 F.count_if(F.col("fate") == BAD_DATE).alias("bad_dates"),
                 F.count_if(F.col("fate") == DUPLICATE).alias("duplicates"),
                 F.sum(F.col("missing_cells").cast("long")).alias("missing_before"),
                 F.sum(F.when(kept | (F.col("fate") == INVERTED), after_fill).otherwise(0)).cast("long")
                  .alias("missing_after"),
                 F.count_if(F.col("fate") == INCOMPLETE).alias("incomplete_dropped"),
                 F.count_if(F.col("fate") == INVERTED).alias("inverted_dropped"),
                 F.count_if(kept).alias("rows_out")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, with the rule that removed it.

    Values are as stored (NaN as NULL) for bad dates and duplicates, and as
    they stood after the fill for incomplete and inverted rows.
    """
    fates = classify_rows(raw).where(F.col("fate") != KEPT)
    return fates.select("fetch_id", "seq", "symbol", "bar_date", F.col("fate").alias("reason"),
                        *[F.col(f"f_{c}").alias(c) for c in VALUE_COLUMNS])
