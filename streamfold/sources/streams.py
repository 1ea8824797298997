"""Streaming sources: landing folders of files and broker records.

A live feed lands as files in a folder; the file source records which
files each micro-batch consumed in the query checkpoint, so a restarted
query resumes exactly where it stopped. ``recursiveFileLookup`` lets
writers drop each delivery in its own sub-folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land under ``path``, with a fixed schema."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files line by line, stamping each line with its arrival time.

    ``arrival_ts`` is the processing time of the micro-batch that read it.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumn("arrival_ts", F.current_timestamp())


def decode_broker_records(records: DataFrame) -> DataFrame:
    """Broker records with key and value decoded as UTF-8 text.

    Keeps topic, partition, offset and timestamp, which name a record and
    order it; binary columns are cast, text columns pass through.
    """
    cols = []
    for name in ("key", "value"):
        dtype = records.schema[name].dataType.simpleString()
        cols.append(F.col(name).cast("string").alias(name) if dtype == "binary" else F.col(name))
    return records.select("topic", "partition", "offset", "timestamp", *cols)


def stream_broker_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one broker topic; needs the Spark Kafka connector on the classpath."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
    return decode_broker_records(records)
