"""ticksmith: sensor and market time-series analytics on Apache Spark.

The library turns raw device telemetry and exchange feeds into keyed
time series, builds time bars and trailing indicators, detects alerts and
groups them into event frames, fills gaps, aligns and blends series, and
exports metric tables and windowed training examples.  Every operator is a
plain ``DataFrame -> DataFrame`` function so Catalyst plans each job as one
query; the same operators back the batch jobs in :mod:`ticksmith.plans`
and the streaming jobs in :mod:`ticksmith.streaming`.
"""

__version__ = "0.1.0"
