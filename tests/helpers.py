import datetime as dt

BAR_SCHEMA = ("symbol string, ts timestamp_ntz, open double, high double, low double, "
              "close double, volume double")


def bars(spark, closes, symbol="X", start=dt.datetime(2024, 1, 1), spread=1.0, step=dt.timedelta(days=1)):
    """Bars with high = close + spread and low = close - spread, one per step."""
    rows = [(symbol, start + i * step, float(c), float(c) + spread, float(c) - spread, float(c), 1.0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def rounded(values, places=6):
    return [None if v is None else round(v, places) for v in values]
