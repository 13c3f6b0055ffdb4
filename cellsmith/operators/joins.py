"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A small side is shipped to every task only within both bounds; beyond them
# the table is left to a shuffle join, where adaptive execution can still
# switch to a broadcast from measured sizes or split skewed keys.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 << 20


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only if it holds at most ``max_rows`` rows
    and about ``max_bytes`` bytes (measured as the length of each row's JSON).

    The check is one aggregate over the small side; only its two sums leave the tasks.
    """
    probe = small.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*small.columns)))), F.lit(0))
        .alias("bytes")).first()
    if probe["rows"] <= max_rows and probe["bytes"] <= max_bytes:
        return F.broadcast(small)
    return small
