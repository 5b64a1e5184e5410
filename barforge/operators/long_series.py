"""Exponential averages of one very long series without putting it in one task.

An EMA step ``y = (1 - a) * y_prev + a * x`` is affine in ``y_prev``. Over a
block of ``n`` rows started from state ``s`` it gives, at the block's ``k``-th
row, ``y_k = (1 - a)^(k + 1) * s + c_k``, where ``c_k`` is the same average
started from zero. So:

1. the series is cut into time blocks (``block``: a column, e.g. the trade's
   hour). Each block's summary (row count, first value, and ``c`` at its last
   row, which is ``sum(a * (1 - a)^(r - 1) * x)`` with ``r`` counting rows
   from the block's end) is a JVM window and aggregate;
2. a per-series scan over the block summaries (one row per block, far fewer
   than rows) carries the state from block to block;
3. one pass over the rows, sorted by series, block and time, computes every
   ``c_k`` and combines it with its block's incoming state. The pass runs in
   ``mapInPandas`` over Arrow batches: each batch handles many blocks at once
   and a block that spans batches continues from the state the previous batch
   left, so no block is ever held whole in memory.

Steps 1 and 3 read the same exchange of the input, and step 2's table is
joined back by a plain join that adaptive execution turns into a broadcast
once its measured size is known. The first block seeds with the series'
first value, as the plain kernel does, and both agree to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _segment_starts(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """True where a row's ``cols`` differ from the previous row's (NULLs equal to NULLs)."""
    new = np.zeros(len(pdf), dtype=bool)
    for c in cols:
        cur, prev = pdf[c], pdf[c].shift()
        both_null = (cur.isna() & prev.isna()).to_numpy()
        differ = (cur != prev).to_numpy(dtype=bool)
        new |= differ & ~both_null
    new[0] = True
    return new


def _same(a: tuple, b: tuple) -> bool:
    return all((x is None or x != x) and (y is None or y != y) or x == y for x, y in zip(a, b))


def blocked_ema(df: DataFrame, value: str, spans: Sequence[int], block: Column,
                keys: Sequence[str] = ("symbol",), order: Sequence[str] = ("ts",),
                names: Sequence[str] | None = None) -> DataFrame:
    """Add ``ema<span>`` of ``value`` per series, computed block by block.

    ``block`` must be non-decreasing along ``order`` within a series, such
    as ``date_trunc('hour', ts)``; blocks set how far one series spreads
    over tasks. Rows whose value is NULL or NaN get NULL averages and are
    skipped by the others, as if absent; every input row is returned.
    """
    names = list(names or [f"ema{s}" for s in spans])
    alphas = [2.0 / (s + 1.0) for s in spans]
    keys, order = list(keys), list(order)
    seg_cols = [*keys, "_block"]
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    rows = df.withColumn("_block", block).withColumn("_x", x).repartition(*seg_cols)
    valued = F.col("_x").isNotNull()

    # 1. Block summaries, on the JVM.
    from_end = (Window.partitionBy(*seg_cols).orderBy(*[F.col(c).desc() for c in order])
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = rows.withColumn("_r", F.sum(valued.cast("long")).over(from_end))
    summary = ranked.groupBy(*seg_cols).agg(
        F.count_if(valued).alias("_n"),
        F.min_by("_x", F.when(valued, F.struct(*order))).alias("_x0"),
        *[F.sum(F.when(valued, F.lit(a) * F.pow(F.lit(1.0 - a), F.col("_r") - 1) * F.col("_x")))
          .alias(f"_last{i}") for i, a in enumerate(alphas)])

    # 2. Incoming state of every block, one small group per series.
    scan_fields = ([T.StructField(k, rows.schema[k].dataType) for k in keys]
                   + [T.StructField("_block", rows.schema["_block"].dataType)]
                   + [T.StructField(f"_in{i}", T.DoubleType()) for i in range(len(spans))])

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block", kind="stable").reset_index(drop=True)
        n = pdf["_n"].to_numpy(dtype="float64")
        seeds = pdf["_x0"].to_numpy(dtype="float64", na_value=np.nan)
        # The series starts at its first valued row; blocks before it carry no state.
        first = int(np.argmax(n > 0)) if (n > 0).any() else len(pdf)
        out = {}
        for i, a in enumerate(alphas):
            last = pdf[f"_last{i}"].to_numpy(dtype="float64", na_value=np.nan)
            ins = np.full(len(pdf), np.nan)
            state = seeds[first] if first < len(pdf) else np.nan
            for b in range(first, len(pdf)):
                ins[b] = state
                if n[b] > 0:
                    state = (1.0 - a) ** n[b] * state + last[b]
            out[f"_in{i}"] = ins
        return pdf.assign(**out)[[f.name for f in scan_fields]]

    states = summary.groupBy(*keys).applyInPandas(carry, T.StructType(scan_fields))

    # 3. Per-row averages from zero within each block, in one streaming pass.
    local_fields = ([T.StructField(f.name, f.dataType) for f in rows.schema.fields]
                    + [T.StructField("_k", T.LongType())]
                    + [T.StructField(f"_c{i}", T.DoubleType()) for i in range(len(spans))])

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None                     # (block key, valued rows so far, c at the last of them)
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            start = _segment_starts(pdf, seg_cols)
            cont = held is not None and _same(held[0], tuple(pdf.loc[0, seg_cols]))
            start[0] = not cont
            seg = np.cumsum(start)      # segment 0 continues the held block
            xs = pdf["_x"].to_numpy(dtype="float64", na_value=np.nan)
            ok = ~np.isnan(xs)
            pos = pd.Series(ok.astype("int64")).groupby(seg).cumsum().to_numpy() - 1
            base = np.where(seg == 0, held[1], 0) if cont else np.zeros(len(pdf), dtype="int64")
            out = {"_k": np.where(ok, pos + base, -1).astype("int64")}
            seg_ok, x_ok, pos_ok = seg[ok], xs[ok], pos[ok]
            head = pd.Series(x_ok).groupby(seg_ok).transform("first").to_numpy()
            lasts = []
            for i, a in enumerate(alphas):
                c = np.full(len(pdf), np.nan)
                if ok.any():
                    seeded = (pd.Series(x_ok).groupby(seg_ok).ewm(alpha=a, adjust=False).mean()
                              .droplevel(0).sort_index().to_numpy())
                    part = seeded - (1.0 - a) ** (pos_ok + 1) * head
                    if cont:
                        m = seg_ok == 0
                        part[m] += (1.0 - a) ** (pos_ok[m] + 1) * held[2][i]
                    c[ok] = part
                out[f"_c{i}"] = c
                tail = c[(seg == seg[-1]) & ok]
                lasts.append(tail[-1] if len(tail) else (held[2][i] if cont and seg[-1] == 0 else 0.0))
            n_tail = int(ok[seg == seg[-1]].sum()) + (held[1] if cont and seg[-1] == 0 else 0)
            held = (tuple(pdf.loc[len(pdf) - 1, seg_cols]), n_tail, lasts)
            yield pdf.assign(**out)

    ordered = rows.sortWithinPartitions(*seg_cols, *order)
    parts = ordered.mapInPandas(local, T.StructType(local_fields))
    # Null-safe keys: rows of a series whose key is NULL still find their state.
    st = states.select(*[F.col(c).alias(f"_s{j}") for j, c in enumerate(seg_cols)],
                       *[f"_in{i}" for i in range(len(spans))])
    match = [parts[c].eqNullSafe(st[f"_s{j}"]) for j, c in enumerate(seg_cols)]
    joined = parts.join(st, match, "left")
    result = joined.withColumns({
        name: F.when(F.col("_k") >= 0,
                     F.pow(F.lit(1.0 - a), F.col("_k") + 1) * F.col(f"_in{i}") + F.col(f"_c{i}"))
        for i, (name, a) in enumerate(zip(names, alphas))})
    return result.select(*df.columns, *names)


def trade_price_ema(trades: DataFrame, spans: Sequence[int] = (20, 50, 200), unit: str = "hour",
                    price: str = "price", keys: Sequence[str] = ("symbol",),
                    order: Sequence[str] = ("ts", "trade_id")) -> DataFrame:
    """``ema<span>`` of every trade's price per series, in trade order, by time blocks of ``unit``.

    A symbol's trades form a series whose length grows with its trading, so
    one busy symbol can hold a large share of the feed; blocking by
    ``date_trunc(unit, ts)`` bounds each task by one block of one symbol.
    Trades without a price (NULL or NaN) get NULL averages and leave the
    averages of the other trades unchanged; every input row is returned.
    """
    return blocked_ema(trades, price, spans, F.date_trunc(unit, F.col(order[0])), keys, order,
                       [f"ema{s}" for s in spans])
