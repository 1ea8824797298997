"""Groups of spelling variants: words that differ by one character.

Every beginning of a word is a node of a trie, and every end is a node of a trie over the
reversed words. Nodes are numbered. A word that is cut at some place, with or without the
character there, then is a pair of numbers. Two words have a pair in common exactly if one
inserted, deleted or replaced character separates them.

The words that share a pair with one character left out differ in that character alone, so
there are at most as many as the alphabet has characters. They are never paired with each
other: all that a word needs to know is how many others there are, and the most frequent one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .chunks import materialize


def _cuts(words: DataFrame) -> DataFrame:
    """Every word cut at all places, as the numbers of two trie nodes: (word, n, at, whole, head,
    tail).

    ``whole`` cuts leave nothing out. The others leave out the character behind the head. The
    number of a node is the hash of its text.
    """
    at, size = F.col("at"), F.char_length("word")
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    both = places.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("whole"))
    return both.where(F.col("whole") | (at < size)).select(
        "*", F.xxhash64(_head()).alias("head"), F.xxhash64(_tail()).alias("tail"))


def _head() -> Column:
    return F.substring("word", F.lit(1), F.col("at"))


def _tail() -> Column:
    return F.substring("word", F.col("at") + F.when(F.col("whole"), 1).otherwise(2),
                       F.char_length("word"))


def spelling_neighbours(words: DataFrame) -> DataFrame:
    """The words at a distance of one character: (word, n, n_near, near).

    ``words`` has distinct words and how often each occurs (word, n). Two words are near if one
    inserted, deleted or replaced code point turns one into the other. ``n_near`` counts the
    near words, and ``near`` (word, n) is the most frequent one; of equally frequent ones it is
    the first in code-point order. A word without near words has 0 and null. Rows with a null
    word or count are dropped; an empty table gives an empty one.
    """
    words = words.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL")
    met = _cuts(words).withColumn("__met", F.count("*").over(Window.partitionBy("head", "tail")))
    # Most cuts meet no other. The rest are told apart by their text, should numbers coincide.
    # Deletions with the same result count once, at the first of equal characters.
    gone = F.substring("word", F.col("at") + 1, F.lit(1))
    first = (F.col("at") == 0) | (gone != F.substring("word", F.col("at"), F.lit(1)))
    met = met.where("__met > 1").select(
        "word", "n", "whole", "head", "tail", _head().alias("head_text"), _tail().alias("tail_text"),
        (~F.col("whole") & first).alias("longer"),
        # Smaller is better: counts are negative, then words ascend.
        F.struct((-F.col("n")).alias("less"), "word").alias("rank"))
    pair = (Window.partitionBy("head", "tail", "head_text", "tail_text").orderBy("whole", "rank")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def member(condition: Column, place: int = 1) -> Column:
        return F.nth_value(F.when(condition, F.col("rank")), place, ignoreNulls=True).over(pair)

    gap = ~F.col("whole")
    groups = met.select(
        "word", "n", "whole", "longer", F.count_if(gap).over(pair).alias("gaps"),
        F.count_if("longer").over(pair).alias("n_longer"), member(gap).alias("best"),
        member(gap, 2).alias("second"), member(F.col("longer")).alias("best_longer"),
        member(F.col("whole")).alias("shorter"))
    deleted = F.col("longer") & F.col("shorter").isNotNull()
    near = groups.select(
        "word", "n",
        F.when(F.col("whole"), F.col("n_longer")).otherwise(
            F.col("gaps") - 1 + deleted.cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least(
            F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best")),
            F.when(deleted, F.col("shorter")))).alias("near"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                         F.lit(None).cast(near.schema["near"].dataType).alias("near"))
    found = near.unionByName(alone).groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return found.select("word", "n", "n_near", F.when(F.col("near").isNotNull(), F.struct(
        "near.word", (-F.col("near.less")).alias("n"))).alias("near"))


def group_spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead every word to its usual spelling: (word, n, n_near, form, form_n, root).

    ``words`` and ``n_near`` are those of ``spelling_neighbours``. The form of a word is its most
    frequent near word, if that is at least ``ratio`` times as frequent; otherwise it is null.
    ``root`` is where the forms lead in the end, or the word itself. Counts have to be positive
    and ``ratio`` above 1, so that forms never lead in a circle.
    """
    usual = F.col("near.n") >= ratio * F.col("n")
    forms = materialize(spelling_neighbours(words).select(
        "word", "n", "n_near", F.when(usual, F.col("near.word")).alias("form"),
        F.when(usual, F.col("near.n")).alias("form_n")), "spelling-forms")
    # Each step is `ratio` times as frequent, which limits their number; every join doubles them.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("__next", "root").alias("root")), "spelling-roots")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(occurrences: DataFrame, least_chars: int = 7, least_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Count the words of a corpus and lead each to its usual spelling.

    ``occurrences`` has one row for each place where a word stands (word). Words that are null,
    shorter than ``least_chars`` code points or rarer than ``least_count`` take no part. Returns
    the columns of ``group_spelling_variants``.
    """
    words = occurrences.where(F.char_length("word") >= least_chars).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)
    return group_spelling_variants(materialize(words, "words"), ratio)
