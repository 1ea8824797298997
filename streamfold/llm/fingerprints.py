"""Fingerprints of texts that can be added, subtracted and compared.

A text is a collection of paragraphs, whose order does not matter. Every paragraph is
hashed to a wide vector of random bits, and the fingerprint of a text is the sum of these
vectors, each lane modulo a power of two. So the fingerprint of two texts together is the
sum of theirs, and a paragraph can be put in or taken out without reading the rest.

Equal collections have equal fingerprints, and different ones differ but for a chance of
about one in 2 to the 128. With a bit read as +1 or -1, the product of two vectors
estimates how many paragraphs the texts share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators.running import BROADCAST_BUCKET_LIMIT, add_buckets, plan_buckets

#: A paragraph: anything up to a line end or punctuation, with the marks and spaces that follow.
PARAGRAPH = r"[^.,;:!?\n]*[.,;:!?\s]*"
#: Hashes of 64 bits that make up a paragraph's vector, one bit a lane. A third one would bring
#: the sums to more columns than Spark generates code for.
HASHES = 2
#: Lanes are kept modulo this power of two.
MODULUS = 1 << 16
#: Documents that one task compares with their successors.
RANGE_ROWS = 10_000


def sum_fingerprints(texts: DataFrame, keys: list[str], text: str = "text",
                     name: str = "fingerprint", paragraph: str = PARAGRAPH) -> DataFrame:
    """The fingerprint of all texts of each group: (keys, ``name``).

    A fingerprint is an array of numbers: how many paragraphs there are, then the lanes.
    The pattern ``paragraph`` finds the paragraphs of a text. Null and empty texts have
    none. Groups with null keys are groups too, and an empty table has none.
    """
    parts = F.filter(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(paragraph), F.lit(0)),
                     lambda part: part != "")
    hashes = [f"__hash{i}" for i in range(HASHES)]
    rows = texts.select(*keys, F.explode_outer(parts).alias("__part")).select(
        *keys, *[F.when(F.col("__part").isNotNull(), F.xxhash64(F.lit(i), "__part")).alias(x)
                 for i, x in enumerate(hashes)])
    # Two lanes share one 64-bit sum. A text has less than 2 to the 30 paragraphs, so the lower
    # one never runs into the upper one.
    pairs = [(x, shift) for x in hashes for shift in range(32)]
    sums = rows.groupBy(*keys).agg(F.count(hashes[0]).alias("__count"), *[
        F.coalesce(F.sum(F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(1 << 32 | 1))),
                   F.lit(0)).alias(f"__sum{i}") for i, (x, shift) in enumerate(pairs)])
    return sums.select(*keys, F.array(F.col("__count").cast("int"), *[
        F.shiftright(f"__sum{i}", shift).bitwiseAND(F.lit(MODULUS - 1)).cast("int")
        for i in range(len(pairs)) for shift in (0, 32)]).alias(name))


def insert(held: Column, added: Column) -> Column:
    """The fingerprint of two collections together."""
    return _with_count(held[0] + added[0], F.zip_with(held, added, lambda a, b: a + b))


def remove(held: Column, gone: Column) -> Column:
    """The fingerprint of a collection without the paragraphs of another that it contains."""
    return _with_count(held[0] - gone[0], F.zip_with(held, gone, lambda a, b: a - b))


def _with_count(count: Column, numbers: Column) -> Column:
    lanes = F.slice(numbers, 2, HASHES * 64)
    return F.concat(F.array(count), F.transform(lanes, lambda x: F.pmod(x, F.lit(MODULUS))))


def as_text(held: Column) -> Column:
    """A fingerprint as hexadecimal digits: eight for the count, four for each lane."""
    lanes = F.transform(F.slice(held, 2, HASHES * 64), lambda x: F.lpad(F.hex(x), 4, "0"))
    return F.lower(F.concat(F.lpad(F.hex(held[0]), 8, "0"), F.array_join(lanes, "")))


def balance(held: Column) -> Column:
    """For every lane, how many more paragraphs have its bit than have not."""
    return F.transform(F.slice(held, 2, HASHES * 64), lambda x: (
        F.pmod(2 * x - held[0] + MODULUS, F.lit(2 * MODULUS)) - MODULUS).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """An estimate, from 0 to 1, of the share of paragraphs that two collections have in common.

    ``a`` and ``b`` are balances. Equal collections give 1. For others the estimate is usually
    within 0.17 of twice the shared paragraphs over all paragraphs of both; a paragraph that
    occurs n times has the weight n * n. An empty collection is like an empty one only.
    """
    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0),
                           lambda total, value: total + value)

    both = product(a, a) + product(b, b)
    return F.when(both == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product(a, b) / both)))


def beside_successors(rows: DataFrame, key: str, range_rows: int = RANGE_ROWS
                      ) -> tuple[DataFrame, WindowSpec]:
    """Place every row in one range with the row that follows it in order of ``key``.

    Returns the rows with a column ``guest``, and a window in which ``lead(1)`` finds the
    successor; the last row is followed by the first. Drop the guests afterwards: they are the
    first row of each range, lent to the range before. The rows are shuffled once. ``key`` is a
    number; null comes first, and rows with equal keys may follow each other in any order.
    """
    # At most this many ranges, so that the table of their first keys can be broadcast.
    range_rows = max(range_rows, math.ceil(rows.count() / BROADCAST_BUCKET_LIMIT))
    plan = plan_buckets(rows, key, range_rows)
    ranged = add_buckets(rows.withColumn("__x", F.col(key).cast("double")), "__x", plan,
                         "__near").drop("__x")
    firsts = ranged.groupBy("__near").agg(F.min(key).alias("__first"))
    in_order = Window.orderBy("__near")
    lent = firsts.select(
        F.col("__first"), F.coalesce(
            F.lag("__near").over(in_order),
            F.max("__near").over(in_order.rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing))).alias("__to"))
    guests = ranged.join(F.broadcast(lent), F.col(key).eqNullSafe(F.col("__first")))
    placed = ranged.withColumn("guest", F.lit(False)).unionByName(
        guests.withColumn("__near", F.col("__to")).drop("__first", "__to")
        .withColumn("guest", F.lit(True)))
    return placed, Window.partitionBy("__near").orderBy("guest", key)


def compare_versions(rows: DataFrame, following: WindowSpec, own: str, edited: str) -> DataFrame:
    """Fingerprint two versions of every text, and compare them and successive texts.

    ``rows`` and ``following`` come from ``beside_successors``. The result has the rows without
    the guests and the two texts, and with ``fingerprint`` and ``edited_fingerprint`` as
    hexadecimal text. ``near_edited`` is the likeness of a text to its edited version and
    ``near_next`` that to the next row's text. Nothing is shuffled.
    """
    kept = [x for x in rows.columns if x not in (own, edited)]
    numbered = rows.withColumn("__place", F.row_number().over(following))
    prints = sum_fingerprints(
        numbered.select("__place", *kept, F.posexplode(F.array(own, edited)).alias("__version", "text")),
        ["__place", *kept, "__version"], name="__own")
    # Every row has become two: its own text, then the edited one.
    versions = Window.partitionBy("__near").orderBy("__place", "__version")
    compared = (prints.withColumn("__balance", balance(F.col("__own")))
                .select("*", F.lead("__own").over(versions).alias("__edited"),
                        F.lead("__balance").over(versions).alias("__edited_balance"),
                        F.lead("__balance", 2).over(versions).alias("__next_balance"))
                .where("__version = 0 AND NOT guest"))
    return compared.select(
        *[x for x in kept if x not in ("__near", "guest")],
        as_text(F.col("__own")).alias("fingerprint"),
        as_text(F.col("__edited")).alias("edited_fingerprint"),
        likeness(F.col("__balance"), F.col("__edited_balance")).alias("near_edited"),
        likeness(F.col("__balance"), F.col("__next_balance")).alias("near_next"))
