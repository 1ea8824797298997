"""Jobs over JSON posts (``post_feed``).

A payload counts only when it is exactly one JSON object (white space
around it allowed). The user language is ``user.lang`` when ``user`` is an
object and ``lang`` a JSON string, compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.json import post_fields
from streamfold.functions.text import space_tokens
from streamfold.operators.trends import hour_of, hour_start, hourly_counts, rising_words
from streamfold.sources.tables import read_table


def parsed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its parsed fields in a struct column ``f``."""
    posts = read_table(spark, tables_dir, "post_feed")
    return posts.select("post_id", "received_ts", "payload", post_fields("payload").alias("f"))


def english_posts(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Valid posts whose user language is exactly ``lang`` and that have a text member."""
    return parsed.filter(F.col("f.valid") & (F.col("f.lang") == F.lit(lang)) & F.col("f.has_text"))


def english_post_texts(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """(text, 1) for each English post with a text; a JSON null text reads "null"."""
    return english_posts(parsed_posts(spark, tables_dir), lang).select(
        "post_id", F.col("f.text").alias("text"), F.lit(1).alias("n"))


def english_post_word_counts(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Word counts over the string texts of English posts."""
    texts = english_posts(parsed_posts(spark, tables_dir), lang).filter(F.col("f.text_is_string"))
    return (texts.select(F.explode(space_tokens("f.text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def english_word_uses(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Which post uses which word in which hour: (ts, hour, word, id), without the empty word."""
    texts = english_posts(parsed, lang).filter(F.col("f.text_is_string"))
    return texts.select(F.col("received_ts").alias("ts"), hour_of("received_ts").alias("hour"),
                        F.explode(F.array_distinct(space_tokens("f.text"))).alias("word"),
                        F.col("post_id").cast("string").alias("id")).filter("word != ''")


def trend_rows(rising: DataFrame) -> DataFrame:
    """Ranked words as the report shows them."""
    return rising.select(hour_start("hour").alias("hour_start"), "rank", "word",
                         F.col("count").alias("post_count"), F.col("prior").alias("prior_count"), "score")


def post_word_trends(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per hour, the words of English posts that rise most above their use in the day before."""
    uses = english_word_uses(parsed_posts(spark, tables_dir))
    return trend_rows(rising_words(hourly_counts(uses), top))


def post_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose payload is not exactly one JSON object, unchanged."""
    return (parsed_posts(spark, tables_dir).filter(~F.col("f.valid"))
            .select("post_id", "received_ts", "payload"))


def post_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts per user language; posts without one form the null group."""
    return (parsed_posts(spark, tables_dir).filter(F.col("f.valid"))
            .groupBy(F.col("f.lang").alias("lang")).agg(F.count(F.lit(1)).alias("post_count")))


_VALID = """
WITH v AS (SELECT *, json_extract(payload, '$.user') AS u FROM post_feed
           WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
l AS (SELECT *, CASE WHEN json_type(u) = 'OBJECT' AND json_type(u, '$.lang') = 'VARCHAR'
                     THEN json_extract_string(u, '$.lang') END AS lang,
             json_extract(payload, '$.text') AS tj FROM v)
"""

POST_LANGUAGE_COUNTS_SQL = _VALID + """
SELECT lang, COUNT(*) AS post_count FROM l GROUP BY lang
"""

POST_FEED_REJECTS_SQL = """
SELECT post_id, received_ts, payload FROM post_feed
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""

ENGLISH_POST_TEXTS_SQL = _VALID + """
SELECT post_id, CASE WHEN json_type(tj) = 'VARCHAR' THEN json_extract_string(payload, '$.text')
                     WHEN json_type(tj) IN ('OBJECT', 'ARRAY') THEN ''
                     ELSE CAST(tj AS VARCHAR) END AS text, 1 AS n
FROM l WHERE lang = 'en' AND tj IS NOT NULL
"""

ENGLISH_POST_WORD_COUNTS_SQL = _VALID + """,
s AS (SELECT json_extract_string(payload, '$.text') AS txt FROM l
      WHERE lang = 'en' AND json_type(tj) = 'VARCHAR'),
k AS (SELECT CASE WHEN length(txt) > 0 AND length(rtrim(txt, ' ')) = 0 THEN []
                  ELSE string_split(rtrim(txt, ' '), ' ') END AS toks FROM s)
SELECT word, COUNT(*) AS word_count FROM (SELECT unnest(toks) AS word FROM k) GROUP BY word
"""

POST_WORD_TRENDS_SQL = _VALID + """,
s AS (SELECT post_id, epoch_us(received_ts) // 3600000000 AS hour,
             json_extract_string(payload, '$.text') AS txt
      FROM l WHERE lang = 'en' AND json_type(tj) = 'VARCHAR'),
k AS (SELECT DISTINCT hour, post_id, unnest(string_split(txt, ' ')) AS word FROM s),
c AS (SELECT hour, word, COUNT(*) AS post_count FROM k WHERE word <> '' GROUP BY ALL),
d AS (SELECT *, COALESCE(SUM(post_count) OVER (PARTITION BY word ORDER BY hour
                         RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS prior_count FROM c),
r AS (SELECT *, 24 * post_count - prior_count AS score,
             ROW_NUMBER() OVER (PARTITION BY hour ORDER BY 24 * post_count - prior_count DESC, word) AS rank
      FROM d)
SELECT to_timestamp(hour * 3600) AS hour_start, rank, word, post_count, prior_count, score
FROM r WHERE rank <= 10 AND score > 0
"""
