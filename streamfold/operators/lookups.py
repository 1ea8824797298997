"""Looking up the latest event before given times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate, running_max)


def latest_before(events: DataFrame, times: DataFrame, key: str, ts: str, tie: str, value: str,
                  name: str = "latest", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add to every row of ``times`` its key's latest event before ``ts``: (ts, tie, value).

    The latest event has the highest ``ts``, then the highest ``tie``. An event at the very time
    asked for is not before it. The column is null where the key has no earlier event.

    Events and times are put in one order, along which a running maximum carries the latest
    event. So no event is paired with a time, and a key with most of the events is split.
    """
    event = F.struct(F.col(ts), F.col(tie), F.col(value))
    kept = F.struct(*times.columns)
    rows = events.select(key, ts, F.lit(1).alias("__order"), event.alias("__event"),
                         F.lit(None).cast(times.select(kept.alias("t")).schema["t"].dataType)
                         .alias("__asked"))
    asked = times.select(key, ts, F.lit(0).alias("__order"),
                         F.lit(None).cast(rows.schema["__event"].dataType).alias("__event"),
                         kept.alias("__asked"))
    found = running_aggregate(rows.unionByName(asked), [key], [ts, "__order"],
                              {name: running_max("__event")}, inclusive=False,
                              rows_per_bucket=rows_per_bucket, stats_from=events)
    return found.where("__order = 0").select("__asked.*", name)
