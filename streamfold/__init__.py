"""streamfold: batch and streaming record-processing jobs on Spark.

The package turns a small shop's raw feeds (sales, trade prints, ticks,
keyed readings, a message log, JSON posts, names, people and places) into
typed tables, running aggregates, time-window summaries and alerts.

Every job is a plain function over DataFrames. Stateless steps live in
``functions`` and ``operators``; whole jobs over the stored tables live in
``plans``; long-running checkpointed forms live in ``streaming``; readers and
writers live in ``sources``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
