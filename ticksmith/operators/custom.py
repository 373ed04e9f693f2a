"""User extension points: own bar aggregates, trailing metrics, multi-stage
metrics and post-processing rules.

* A bar aggregate is any mergeable Spark aggregate ``Column`` (``sum``,
  ``max``, ``count_if`` ...); it is added to the single bar aggregation, so
  it gets map-side partial aggregation like the built-in bar metrics.
* A trailing metric is a function of :class:`~ticksmith.operators.indicators.FrameContext`
  returning columns over the shared lookback frame.
* A multi-stage metric declares the bar aggregates it needs, then transforms
  the bars (it may filter or re-key them) and names helper columns to hide.
* A post rule is a ``DataFrame -> DataFrame`` function applied to merged bars.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from ticksmith.operators.bars import tumbling_bars


@dataclass
class MultiStageMetric:
    """A metric built in stages on top of bars.

    ``bar_aggregates`` are added to the bar aggregation; ``compute`` turns
    the bars into the metric's rows; ``hidden`` columns are dropped from the
    result.
    """
    name: str
    bar_aggregates: Mapping[str, Column]
    compute: Callable[[DataFrame], DataFrame]
    hidden: Sequence[str] = field(default_factory=list)


def bars_with_metric(points: DataFrame, keys: Sequence[str], width_s: float,
                     metric: MultiStageMetric, **bar_options) -> DataFrame:
    """Bars carrying the metric's declared aggregates, then the metric's stages."""
    bars = tumbling_bars(points, keys, width_s, extra=metric.bar_aggregates, **bar_options)
    out = metric.compute(bars)
    return out.drop(*[c for c in metric.hidden if c in out.columns])


def apply_rules(bars: DataFrame, rules: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply post-processing rules in order (each may add, change or drop rows)."""
    for rule in rules:
        bars = bars.transform(rule)
    return bars
