"""Exact search for the nearest binary codes by multi-index hashing.

A code is cut into segments, and each segment has an index of its own. If two
codes differ in less than m * (r + 1) bits, one of their m segments differs in r
bits at most. So a query looks up all segment values within a radius that grows
from 0, and stops as soon as its kth verified distance is below that bound.

Codes are spread over parts, every query visits every part, and each part
returns its k best. Neither the codes nor the queries meet in one place.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Codes that one part indexes.
PART_ROWS = 1_000_000


class SegmentIndex:
    """An index over codes of equal length, given as rows of 0 and 1."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.packed = ids, np.packbits(codes, axis=1)
        bits = codes.shape[1]
        # Segments of about log2(n) bits hold about one code for each value.
        count = max(1, math.ceil(bits / min(20, max(1, math.log2(max(2, len(ids)))))))
        edges = np.linspace(0, bits, count + 1).astype(int)
        self.segments = [slice(a, b) for a, b in zip(edges, edges[1:])]
        self.order, self.first = [], []
        for segment in self.segments:
            values = self._values(codes, segment)
            order = np.argsort(values, kind="stable")
            size = 1 << (segment.stop - segment.start)
            self.order.append(order)
            self.first.append(np.searchsorted(values[order], np.arange(size + 1)))
        self.masks: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def _values(codes: np.ndarray, segment: slice) -> np.ndarray:
        part = codes[..., segment].astype(np.int64)
        return part @ (1 << np.arange(part.shape[-1]))

    def _within(self, width: int, radius: int) -> np.ndarray:
        """All changes of exactly ``radius`` bits to a segment of ``width`` bits."""
        if (width, radius) not in self.masks:
            self.masks[width, radius] = np.array(
                [sum(1 << i for i in bits) for bits in combinations(range(width), radius)], np.int64)
        return self.masks[width, radius]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes; of equally near ones the lowest ids."""
        seen = np.zeros(len(self.ids), bool)
        found, away = np.empty(0, np.int64), np.empty(0, np.int64)
        packed = np.packbits(code)
        widest = max(s.stop - s.start for s in self.segments)
        for radius in range(widest + 1):
            for number, segment in enumerate(self.segments):
                width = segment.stop - segment.start
                if radius > width:
                    continue
                values = self._values(code, segment) ^ self._within(width, radius)
                low = self.first[number][values]
                many = self.first[number][values + 1] - low
                places = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                rows = self.order[number][places]
                rows = rows[~seen[rows]]
                seen[rows] = True
                found = np.append(found, rows)
                away = np.append(away, np.bitwise_count(self.packed[rows] ^ packed).sum(1, dtype=np.int64))
                # Later segments are still unsearched at this radius.
                covered = len(self.segments) * radius + number
                if len(found) >= k and np.partition(away, k - 1)[k - 1] <= covered:
                    return self._best(found, away, k)
        return self._best(found, away, k)

    def _best(self, found: np.ndarray, away: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        best = np.lexsort((self.ids[found], away))[:k]
        return self.ids[found[best]], away[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, part_rows: int = PART_ROWS) -> DataFrame:
    """The k nearest of ``codes`` (id, code) for each of ``queries`` (id, code), by the
    number of differing bits.

    A code is an array of 0 and 1. Returns (query_id, rank, id, distance), ranked from 1;
    equally near codes are ranked by id. A query that is one of the codes finds itself. Rows
    without an id or a code take no part. Codes are compared with those of their own length.
    Repeated codes and ids all count. Fewer than k codes give fewer rows.
    """
    codes, queries = (x.select("id", "code").where("id IS NOT NULL AND code IS NOT NULL")
                      for x in (codes, queries))
    parts = max(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil(codes.count() / part_rows))

    def search(key, codes: pa.Table, queries: pa.Table) -> pa.Table:
        rows = {"query_id": [], "id": [], "distance": []}
        if len(codes) and len(queries):
            index = SegmentIndex(codes["id"].to_numpy(), _bits(codes["code"]))
            for query, code in zip(queries["id"].to_pylist(), _bits(queries["code"])):
                ids, away = index.nearest(code, k)
                rows["query_id"] += [query] * len(ids)
                rows["id"] += ids.tolist()
                rows["distance"] += away.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in rows.items()})

    length = F.size("code").alias("bits")
    spread = codes.select("*", length, F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    visits = queries.select("*", length, F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    found = spread.groupBy("part", "bits").cogroup(visits.groupBy("part", "bits")).applyInArrow(
        search, "query_id long, id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance")


def _bits(codes: pa.ChunkedArray) -> np.ndarray:
    flat = codes.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(codes), -1).astype(np.uint8)


def sign_code(embedding: str):
    """One bit for each dimension: whether it is positive. Null dimensions count as 0."""
    return F.transform(embedding, lambda x: F.coalesce(x > 0, F.lit(False)).cast("byte"))


def nearest_embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest sign codes of every hundredth embedding, among all embeddings."""
    codes = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"), 10)
