"""Broadcasting small lookup tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (language codes, n-gram weights) stay far below this; a larger
# table is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 1_000_000


_checked: dict[tuple[int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the small
    tables it is meant for, and its answer is remembered per plan; beyond the
    bound Spark's planner picks a shuffle join.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _checked[key] else df
