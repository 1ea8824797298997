"""Token counts kept by content, so that no text is ever encoded twice.

The cache is a Parquet table of digests and counts. A digest of the text and a
digest of the tokenizer's file name an entry. Texts without an entry are encoded
once per distinct content, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .tokenizing import count_sentencepiece, ship_tokenizer, texts_of, tokenizer_path
from .words import text_slices

CACHE = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing has been stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer: str, cache_path: str, text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """Count the ids that a sentencepiece model gives for every whole text.

    Only distinct texts that are missing in the cache at ``cache_path`` are encoded, and
    the cache is extended by them. Returns the rows of ``docs`` with the column ``count``
    (replaced if it exists). A null text counts as empty, which has 0 tokens. Repeated
    texts and repeated rows share one entry. Two jobs that extend a cache at the same
    time may store an entry twice, which does no harm.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    local = ship_tokenizer(spark, tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in text_slices(batch["text"]):
                part = batch[cut]
                yield pa.RecordBatch.from_pydict({
                    "tokenizer": pa.array([version] * len(part), pa.string()),
                    "digest": part["digest"],
                    "n_tokens": pa.array(count_sentencepiece(texts_of(part["text"]), local()),
                                         pa.int64())})

    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    texts = docs.select(digest.alias("digest"), content.alias("text"))
    missing = texts.join(stored, "digest", "left_anti").groupBy("digest").agg(
        F.first("text").alias("text"))
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache_path)
    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy(
        F.col("digest").alias("__digest")).agg(F.first("n_tokens").alias(count))
    return docs.drop(count).withColumn("__digest", digest).join(counts, "__digest").drop("__digest")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 4,096 tokens.

    The counts are stored in a cache of this run under the shared checkpoint folder.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_path("piece_bpe_32k.model"),
                           scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > 4096).alias("over_limit"))
