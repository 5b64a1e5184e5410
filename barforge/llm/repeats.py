"""Rows whose key occurs more than once, found in one pass over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def with_repeated_key(rows: DataFrame, key: str, size: str | None = None, percent: int = 0) -> DataFrame:
    """The rows that share their non-null ``key`` with another row, in the order of the key.

    With ``size``, the other row must also be of like size: the smaller at least ``percent`` of the larger. A partition is read as a stream that remembers one row, so a frequent key needs no memory.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joined = None, False  # the last row so far, and whether it belongs with the one before it
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            keys = table[key].to_numpy()
            same = keys[1:] == keys[:-1]
            if size:
                sizes = table[size].to_numpy()
                same &= 100 * sizes[:-1] >= percent * sizes[1:]
            wanted = np.append(same, False) | np.append(joined, same)
            yield from table.slice(0, len(table) - 1).filter(pa.array(wanted[:-1])).to_batches()
            held, joined = table.slice(len(table) - 1).combine_chunks().to_batches()[0], bool(wanted[-1])
        if held is not None and joined:
            yield held

    order = [key, size] if size else [key]
    return rows.where(rows[key].isNotNull()).repartition(key).sortWithinPartitions(*order).mapInArrow(keep, rows.schema)
