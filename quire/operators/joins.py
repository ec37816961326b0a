"""Joins of a large fact table to a dimension.

A dimension is broadcast only after a check has proven it small.  It is
written to the checkpoint folder first, so that the check and the join share
the work of computing it.  Beyond the bound the join is left to a shuffle join, where adaptive execution splits the
partitions of hot keys (one book can hold a large share of all reviews).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task: rows and raw bytes (its hashed
# copy takes more memory, so the bound matches the adaptive threshold).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_FIXED_WIDTH = 8


def _row_bytes(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif t in ("array", "map", "struct"):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.col(f.name))), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED_WIDTH))
    total = F.lit(16)
    for p in parts:
        total = total + p
    return total


def fits_broadcast(
    dim: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Rows and bytes are added up in each task, so one row per task is shuffled.
    """
    rows, size = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(dim)).alias("bytes")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting it only if proven small.

    ``how`` must keep the fact side (inner or left), since only the right side
    of a join can be broadcast.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join_dimension cannot broadcast the dimension for a {how} join")
    dim = dim.checkpoint()
    if fits_broadcast(dim, max_rows, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
