"""Joins of ``people`` (person_id, name) with ``places`` (person_id, state).

Ids repeat on both sides, so every matching pair is emitted; a null id never
matches. Outer joins fill the missing side's text with the four-letter text
"NULL", and keep present values, real nulls included, as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.joins import join_full, join_inner, join_left, join_right
from streamfold.sources.tables import read_table

FILL = "NULL"
COLUMNS = ["person_id", "name", "state"]


def _sides(spark, tables_dir):
    people = read_table(spark, tables_dir, "people").select("person_id", "name")
    places = read_table(spark, tables_dir, "places").select("person_id", "state")
    return people, places


def people_places_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, places = _sides(spark, tables_dir)
    return join_inner(people, places, "person_id").select(*COLUMNS)


def people_places_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, places = _sides(spark, tables_dir)
    return join_left(people, places, "person_id", FILL).select(*COLUMNS)


def people_places_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, places = _sides(spark, tables_dir)
    return join_right(people, places, "person_id", FILL).select(*COLUMNS)


def people_places_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, places = _sides(spark, tables_dir)
    return join_full(people, places, "person_id", FILL).select(*COLUMNS)


def people_places_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined pairs and distinct persons per state, without building the pairs.

    Both sides are first reduced to counts (people per id, places per id and
    state), so a hot id costs one row instead of the product of its rows.
    pair_count is then the sum of products, and person_count the number of
    ids, since (id, state) is unique after the reduction.
    """
    people, places = _sides(spark, tables_dir)
    per_id = people.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_people"))
    per_state = places.filter(F.col("person_id").isNotNull()).groupBy("person_id", "state").agg(
        F.count(F.lit(1)).alias("n_places"))
    return (per_id.join(per_state, "person_id")
            .groupBy("state")
            .agg(F.sum(F.col("n_people") * F.col("n_places")).alias("pair_count"),
                 F.count(F.lit(1)).alias("person_count")))


PEOPLE_PLACES_INNER_JOIN_SQL = """
SELECT p.person_id, p.name, l.state FROM people p JOIN places l ON p.person_id = l.person_id
"""

PEOPLE_PLACES_LEFT_JOIN_SQL = """
SELECT p.person_id, p.name, CASE WHEN l.person_id IS NULL THEN 'NULL' ELSE l.state END AS state
FROM people p LEFT JOIN places l ON p.person_id = l.person_id
"""

PEOPLE_PLACES_RIGHT_JOIN_SQL = """
SELECT l.person_id, CASE WHEN p.person_id IS NULL THEN 'NULL' ELSE p.name END AS name, l.state
FROM people p RIGHT JOIN places l ON p.person_id = l.person_id
"""

PEOPLE_PLACES_FULL_JOIN_SQL = """
SELECT CASE WHEN l.__row IS NOT NULL THEN l.person_id ELSE p.person_id END AS person_id,
       CASE WHEN p.__row IS NULL THEN 'NULL' ELSE p.name END AS name,
       CASE WHEN l.__row IS NULL THEN 'NULL' ELSE l.state END AS state
FROM (SELECT *, 1 AS __row FROM people) p
FULL JOIN (SELECT *, 1 AS __row FROM places) l ON p.person_id = l.person_id
"""

PEOPLE_PLACES_STATE_COUNTS_SQL = """
SELECT l.state, COUNT(*) AS pair_count, COUNT(DISTINCT p.person_id) AS person_count
FROM people p JOIN places l ON p.person_id = l.person_id GROUP BY l.state
"""
