"""A training corpus from raw documents: five stages, each written before the next reads it.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.chunks import materialize
from streamfold.llm.contamination import contaminated, mark_benchmark_passages
from streamfold.llm.language import UNKNOWN, has_letter, held_out, identify_languages, learn_profiles
from streamfold.llm.near_copies import group_near_copies
from streamfold.llm.packing import pack_documents
from streamfold.llm.repeats import remove_repeated_passages
from streamfold.llm.tokenizing import tokenizer_path
from streamfold.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: those with no text or without a letter."""
    profiles = learn_profiles(docs.where(~held_out()))
    if not profiles:  # without labels no language has a name, but texts still have one
        return docs.where(has_letter("text"))
    found = identify_languages(docs, profiles, lang_pred="__lang", score="__score")
    return found.where(F.col("__lang") != UNKNOWN).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies (five-word shingles, similarity 0.8 or more), keep the
    document with the smallest id.

    Rows that share an id stay or go together. A row without an id stays."""
    groups = group_near_copies(docs, "doc_id", shingle=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id",
                     "left_anti").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that occur more than once; drop documents left without words."""
    cleaned = remove_repeated_passages(docs, window=50, report="__repeats")
    return cleaned.where("__repeats.n_words > __repeats.n_removed").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of the benchmark."""
    marked = mark_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"),
                                     report="__benchmark")
    return marked.where(~contaminated("__benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("repeated passages", remove_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
