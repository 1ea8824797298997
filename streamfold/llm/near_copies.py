"""Groups of near copies: an exact self-join on the Jaccard distance of shingle sets.

Sets of shingles with the Jaccard distance form a metric space, and the join
divides it into regions around pivots.

- The first pivots are single shingles. A set belongs to the region of the one with
  the lowest code, which near copies mostly share. Ordered from rare to common, sets
  closer than the threshold share one of their first few shingles, so a set visits
  only the regions of sets with which it shares one of those.
- Inside a region, sets are ordered by their distance to one member. By the
  triangle inequality, a linked set lies within a narrow window of that order. A
  region that is too large for one task is cut into rings of that distance, and
  neighbouring rings are joined.

Two things keep the work in proportion to the corpus. A set with too many
shingles that occur nowhere else has no links and never enters a region. And as
the result is groups, sets already in one group are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import read_table
from .chunks import answered, count_codes, materialize, range_bits, unpack_table, write_chunks
from .components import connected_components
from .words import FOLDED, returning_memory, split_words, window_codes

#: Sets that one task joins; larger regions are cut.
REGION_ROWS = 20_000


def _shingles(table: pa.Table, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, text by text, and where each text begins."""
    words = split_words(table[text], FOLDED)
    starts, codes = words.windows(size)
    owner = np.searchsorted(words.first, starts, "right") - 1
    lengths = np.diff(words.first)
    for short in range(1, size):  # fewer words: the whole text is one shingle
        texts = np.flatnonzero(lengths == short)
        if len(texts):
            whole = window_codes(words.code, short)[words.first[texts]] ^ np.uint64(short)
            owner, codes = np.append(owner, texts), np.append(codes, whole)
    order = np.argsort(codes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    owner, codes = owner[order], codes[order]
    if len(codes):
        new = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))
        owner, codes = owner[new], codes[new]
    return codes, np.searchsorted(owner, np.arange(len(table) + 1))


def _needed(n, percent: int):
    """The fewest shingles a set of n must share with a linked one."""
    return -(-percent * n // 100)


def _region_links(members: pa.Table, percent: int) -> pa.Table:
    """Links that connect all groups among the members of one region."""
    ids, groups = members["id"].to_numpy(), np.unique(members["root"], return_inverse=True)[1]
    sizes = members["n"].to_numpy()
    codes = [np.frombuffer(x.as_py(), np.uint64) for x in members["codes"]]
    near = (100 - percent) / 100 + 1e-9

    def laid_out(order):
        ends = np.cumsum([len(codes[i]) for i in order])
        return np.unique(np.concatenate([codes[i] for i in order]), return_inverse=True)[1], \
            np.concatenate([[0], ends])

    def shared(pivot, low, high):
        marks[shingles[bounds[pivot]:bounds[pivot + 1]]] = True
        found = np.add.reduceat(marks[shingles[bounds[low]:bounds[high]]],
                                bounds[low:high] - bounds[low], dtype=np.int64)
        marks[shingles[bounds[pivot]:bounds[pivot + 1]]] = False
        return found

    shingles, bounds = laid_out(range(len(ids)))
    marks = np.zeros(shingles.max() + 1, bool)
    both = shared(0, 0, len(ids))
    away = 1 - both / (sizes + sizes[0] - both)
    order = np.argsort(away)
    away, ids, sizes, groups = away[order], ids[order], sizes[order], groups[order]
    shingles, bounds = laid_out(order)
    asked = np.zeros(len(ids), bool)
    links = []
    while True:
        # Of any two groups, one is not the largest; its members look for links.
        largest = np.bincount(groups).argmax()
        open_ = np.flatnonzero(~asked & (groups != largest))
        if not len(open_):
            break
        for pivot in open_:
            if groups[pivot] == largest:
                continue
            asked[pivot] = True
            low = np.searchsorted(away, away[pivot] - near, "left")
            high = np.searchsorted(away, away[pivot] + near, "right")
            if (groups[low:high] == groups[pivot]).all():
                continue
            both = shared(pivot, low, high)
            linked = 100 * both >= percent * (sizes[low:high] + sizes[pivot] - both)
            # Its codes lack the shingles of its own, so a set can seem unlike itself.
            linked[pivot - low] = True
            joined, first = np.unique(groups[low:high][linked], return_index=True)
            if len(joined) > 1:
                others = np.flatnonzero(linked)[first] + low
                links += [(ids[pivot], ids[i]) for i in others if groups[i] != groups[pivot]]
                target = largest if largest in joined else groups[pivot]
                groups[np.isin(groups, joined)] = target
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _join_regions(members: DataFrame, percent: int, region_rows: int) -> DataFrame:
    """Links within every region of (region, id, n, root, codes)."""
    sizes = members.groupBy("region").agg(F.count("*").alias("rows"), F.min("id").alias("pivot"))
    sizes = sizes.where(F.col("rows") > 1)
    large = sizes.where(F.col("rows") > region_rows)
    whole = members.join(sizes.where(F.col("rows") <= region_rows).select("region"), "region")
    found = whole.groupBy("region").applyInArrow(lambda t: _region_links(t, percent),
                                                 "a long, b long")
    if large.isEmpty():
        return found
    pivots = large.join(members.select("region", F.col("id").alias("pivot"),
                                       F.col("n").alias("pivot_n"),
                                       F.col("codes").alias("pivot_codes")), ["region", "pivot"])
    slices = F.ceil(2 * F.col("rows") / region_rows)
    placed = members.join(pivots, "region").mapInArrow(
        lambda batches: _away(batches), StructType([
            *members.schema.fields, *StructType.fromDDL(
                "pivot long, rows long, shared long, pivot_n long").fields]))
    union = F.col("n") + F.col("pivot_n") - F.col("shared")
    ring = F.floor((1 - F.col("shared") / union) / ((100 - percent) / 100 + 1e-9))
    cell = F.struct(F.col("ring"), F.pmod(F.xxhash64("id"), F.col("slices")).alias("slice"))
    other = F.explode(F.expr(
        "flatten(transform(sequence(greatest(ring - 1, 0), ring + 1), r -> "
        "transform(sequence(0L, slices - 1), s -> struct(r AS ring, s AS slice))))"))
    placed = materialize(placed.withColumns({"ring": ring, "slices": slices}), "rings")
    cells = placed.withColumn("cell", cell).withColumn("other", other)
    # Everything in the innermost ring is linked to the pivot, so it needs no more comparing.
    cells = cells.where((F.col("ring") > 0) | (F.col("other.ring") > 0)).withColumn(
        "region", F.xxhash64("region", F.least("cell", "other"), F.greatest("cell", "other")))
    core = placed.where(100 * F.col("shared") >= percent * union)
    return found.union(core.select("id", "pivot")).union(
        cells.select(members.columns).groupBy("region").applyInArrow(
            lambda t: _region_links(t, percent), "a long, b long"))


def _away(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each set shares with the pivot of its region."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        shared = [len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64),
                                     np.frombuffer(b.as_py(), np.uint64), assume_unique=True))
                  for a, b in zip(table["codes"], table["pivot_codes"])]
        yield from table.select(["region", "id", "n", "root", "codes", "pivot", "rows"]
                                ).append_column("shared", pa.array(shared, pa.int64())
                                                ).append_column("pivot_n", table["pivot_n"]
                                                                ).to_batches()


def group_near_copies(docs: DataFrame, key: str, text: str = "text", shingle: int = 4,
                      percent: int = 85, region_rows: int = REGION_ROWS) -> DataFrame:
    """Group texts that are linked, directly or over others, by similar shingle sets.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text's
    set has its distinct runs of ``shingle`` words; a text of fewer words has itself as
    its only shingle. Two texts link when the Jaccard similarity of their sets is at
    least ``percent`` hundredths. The join is exact and has no limit on partners.

    Returns one row per row of ``docs``: ``key``, n_shingles, and component_id, the
    smallest key in the group. Null and empty texts have no shingles and stay alone,
    with their own key. Repeated rows are texts of their own that link to each other. A
    row with a null key is grouped too; its group is named by the smallest other key.
    """
    chunks = write_chunks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text")
    bits = range_bits(chunks)
    counts = count_codes(
        chunks, lambda row: (_shingles(unpack_table(row["data"]), "text", shingle)[0], None),
        bits, 4, "counts")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {x: batch[x][at].as_py() for x in ("chunk", "data", "counts")}
                table = unpack_table(row["data"])
                codes, first = _shingles(table, "text", shingle)
                digits = answered(codes, row["counts"], bits, 4)
                n = np.diff(first)
                common = np.diff(np.concatenate([[0], np.cumsum(digits > 1)])[first])
                kept, heads, home = [None] * len(n), [None] * len(n), [None] * len(n)
                for i in np.flatnonzero((common >= _needed(n, percent)) & (n > 0)):
                    own, rank = codes[first[i]:first[i + 1]], digits[first[i]:first[i + 1]]
                    own = own[np.argsort(rank, kind="stable")][n[i] - common[i]:]
                    kept[i], home[i] = own.tobytes(), int(own.view(np.int64).min())
                    heads[i] = own[:common[i] - _needed(n[i], percent) + 1].view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array((row["chunk"] << 17) + np.arange(len(n)), pa.int64()),
                    "key": table["key"].combine_chunks(), "n": pa.array(n, pa.int64()),
                    "unique": pa.array(n - common, pa.int64()),
                    "codes": pa.array(kept, pa.binary()), "home": pa.array(home, pa.int64()),
                    "heads": pa.array(heads, pa.list_(pa.int64()))})

    found = materialize(chunks.join(counts, "chunk", "left").mapInArrow(returning_memory(sets), StructType([
        StructField("id", LongType()),
        StructField("key", docs.schema[key].dataType),
        *StructType.fromDDL("n long, unique long, codes binary, home long, heads array<long>").fields])), "sets")

    # Equal sets are one member. A set with a shingle of its own has no equal.
    members = found.where("codes IS NOT NULL")
    digest = F.when(F.col("unique") == 0, F.sha2("codes", 256)).otherwise(F.col("id").cast("string"))
    equal = members.select("id", digest.alias("digest"))
    links = equal.join(equal.groupBy("digest").agg(F.min("id").alias("b")), "digest").select(
        F.col("id").alias("a"), "b")
    links = materialize(links, "equal-sets")
    members = members.join(links.where("a = b").select(F.col("a").alias("id")), "id", "left_semi")
    members = materialize(members.select("id", "n", "codes", "heads", "home"), "members")

    # Each set joins its own region first.
    links = materialize(links.union(_join_regions(
        members.select(F.col("home").alias("region"), "id", "n", F.col("id").alias("root"), "codes"),
        percent, region_rows)), "region-links")
    roots = materialize(connected_components(links), "roots").withColumnRenamed("node", "id")
    placed = materialize(members.select("id", "n", "heads", "home").join(roots, "id"), "placed")

    # Then sets visit the regions of sets that they may be linked with: those of another
    # group that share one of the first shingles. Of two regions, the smaller one travels.
    sizes = placed.groupBy("home").agg(F.count("*").alias("rows"))
    heads = placed.select(F.explode("heads").alias("head"), "home", "root", "n").join(sizes, "home")
    span = [F.min("n").alias("low"), F.max("n").alias("high"), F.min("rows").alias("rows")]
    groups = materialize(heads.groupBy("head", "home", "root").agg(*span), "heads")
    hosts = groups.groupBy("head", "home").agg(
        F.min("low").alias("host_low"), F.max("high").alias("host_high"), F.min("rows").alias("host_rows"),
        F.min("root").alias("first_root"), F.max("root").alias("last_root")
    ).withColumnRenamed("home", "region")
    visits = groups.join(hosts, "head").where(
        ((F.col("first_root") != F.col("root")) | (F.col("last_root") != F.col("root")))
        & (100 * F.col("high") >= percent * F.col("host_low"))
        & (100 * F.col("host_high") >= percent * F.col("low"))
        & (F.struct("rows", "home") < F.struct("host_rows", "region")))
    visits = materialize(visits.select("home", "root", "region").distinct(), "visits")
    places = placed.join(visits, ["home", "root"]).select("id", "root", "region").union(
        placed.join(visits.select(F.col("region").alias("home")).distinct(), "home").select(
            "id", "root", "home"))
    guests = members.select("id", "n", "codes").join(places, "id").select(
        "region", "id", "n", "root", "codes")
    links = roots.select("id", "root").union(_join_regions(guests, percent, region_rows))
    roots = connected_components(links.toDF("a", "b")).withColumnRenamed("node", "id")

    rows = found.select("id", "key", "n").join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    rows = materialize(rows, "grouped")
    names = rows.groupBy("root").agg(F.min("key").alias("component_id"))
    return rows.join(names, "root").select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                                           "component_id")


def document_near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles and the smallest document id
    reachable over links of a similarity of 0.85 or more."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), "doc_id")
