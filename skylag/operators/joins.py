"""Joins against small sides whose size is checked before it is broadcast.

A side is broadcast only after counting it against an explicit row bound.
Beyond the bound the join stays a shuffle join, where adaptive execution
splits skewed partitions (``spark.sql.adaptive.skewJoin.enabled``) so one hot
key never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skylag.session import cut_lineage

# Largest side, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest dimension, in rows, that is inlined into expressions as a literal.
DEFAULT_INLINE_ROWS = 10_000


def bounded_count(df: DataFrame, bound: int) -> int:
    """Row count of ``df`` capped at ``bound + 1`` (stops scanning early)."""
    return df.limit(bound + 1).count()


def collect_bounded(df: DataFrame, bound: int = DEFAULT_INLINE_ROWS,
                    what: str = "dimension") -> list[Row]:
    """Collect a small dimension after proving it holds at most ``bound`` rows."""
    n = bounded_count(df, bound)
    if n > bound:
        raise ValueError(f"{what} has more than {bound} rows; refusing to inline it")
    return df.collect()


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                materialize: bool = False) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is provably small.

    With ``materialize`` the small side is first written to the checkpoint
    folder, so that counting it and joining it do not compute it twice (used
    when the small side is an aggregate of a large table).
    """
    if materialize:
        small = cut_lineage(small)
    if bounded_count(small, max_broadcast_rows) <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
