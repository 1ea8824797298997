"""The current value of every message key, kept up to date as the topics stream in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamfold.plans.messages import current_values, keyed_records, latest_records
from streamfold.streaming.merged import read_merged, write_part


@dataclass
class LatestValuesJob:
    """A ``foreachBatch`` job that keeps each key's latest record.

    The latest record is a maximum, so records may arrive in any order and any number of times.
    A deleted key keeps its last record, since an older one may still arrive.
    """

    spark: SparkSession
    table: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_part(keyed_records(batch), self.table, "latest", batch_id, latest_records)

    def read(self) -> DataFrame:
        """The table as the latest batch left it."""
        return current_values(read_merged(self.spark, self.table, "latest", latest_records))
