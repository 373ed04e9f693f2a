"""As-of joins: each row with the latest event of its key at or before its time.

Both tables are merged in time order and the last event is carried forward, in
chunks of time, so that a busy key is many tasks and no pair of rows is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import bar_index
from ticksmith.operators.ordered import ordered_scan


def join_latest(rows: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, event_ts: str,
                columns: Sequence[str], chunk_s: float = 3600.0) -> DataFrame:
    """Add ``event_ts`` and ``columns`` of the latest event at or before each row's ``ts``.

    Of events at one time, the one with the largest ``columns`` counts, compared
    in turn.  Rows without an earlier event and rows with a missing key stay,
    with nulls.
    """
    keys = list(keys)
    known = events.dropna(subset=[*keys, event_ts]).groupBy(*keys, event_ts).agg(F.max(F.struct(*columns)).alias("_event"))
    known = known.select(*keys, F.col(event_ts).alias("_at"), F.lit(0).alias("_side"), F.struct(
        event_ts, *(F.col(f"_event.{c}") for c in columns)).alias("_latest"))
    merged = rows.select(*keys, F.col(ts).alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_row")).unionByName(
        known, allowMissingColumns=True)
    # At one time events come first.
    found = ordered_scan(merged, keys, ["_at", "_side"], bar_index("_at", chunk_s), carry_cols=["_latest"])
    return found.where("_side = 1").select("_row.*", "carry__latest.*")
