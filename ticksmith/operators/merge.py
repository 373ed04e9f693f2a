"""Merging metric sets computed separately for the same series and window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FLAGS = ("has_gap_fill", "is_all_gap_fill")


def merge_metric_sets(base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str],
                      window: str = "window_start", bounds: Sequence[str] = ("window_end",),
                      exclude: Sequence[str] = (), count_col: str = "data_point_count") -> DataFrame:
    """One row per base row with the metrics of every set.

    Each other set is left-joined on ``keys + [window]``, so windows without a
    base bar are dropped.  A metric present in two sets must agree: equal
    values collapse to one column and different values (or different window
    bounds) stop the job with an error.  ``has_gap_fill`` is ORed over the
    sets, ``is_all_gap_fill`` is recomputed from the point count, and the
    ``exclude`` metrics are dropped from the output.
    """
    join_keys = [*keys, window]
    merged = base
    for i, other in enumerate(others):
        tag = f"_m{i}_"
        renamed = other.select(*join_keys, *[F.col(c).alias(tag + c) for c in other.columns
                                             if c not in join_keys])
        merged = merged.join(renamed, on=join_keys, how="left")
        for c in other.columns:
            if c in join_keys:
                continue
            theirs = F.col(tag + c)
            if c in merged.columns:
                ours = F.col(c)
                if c == "has_gap_fill":
                    merged = merged.withColumn(c, ours | F.coalesce(theirs, F.lit(False)))
                else:
                    what = "window bounds" if c in bounds else f"metric {c}"
                    conflict = ours.isNotNull() & theirs.isNotNull() & (ours != theirs)
                    merged = merged.withColumn(c, F.when(
                        conflict,
                        F.raise_error(F.concat(F.lit(f"conflicting {what} for series "),
                                               F.to_json(F.struct(*join_keys))))
                    ).otherwise(F.coalesce(ours, theirs)).cast(merged.schema[c].dataType))
            else:
                merged = merged.withColumn(c, theirs)
            merged = merged.drop(tag + c)
    if count_col in merged.columns and "is_all_gap_fill" in merged.columns:
        merged = merged.withColumn("is_all_gap_fill", F.col(count_col) == 0)
    return merged.drop(*[c for c in exclude if c in merged.columns])
