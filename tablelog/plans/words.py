"""Word frequencies over the ``text_lines`` topic.

Each distinct record (partition, offset) with a non-null value is lowercased and
split at single spaces (see :mod:`tablelog.functions.text`); null values are
quarantined instead of failing the job.  The running history gives, for every
token in log order (ts, partition, offset, then token position), the word's
count so far - what a per-record output stream with caching off would show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.functions.sql import CUTOFF_SQL, duckdb_lower
from tablelog.functions.text import line_tokens as tokenize
from tablelog.operators.scans import (
    DEFAULT_BUCKET_SECONDS,
    running_aggregate,
    time_bucket,
)
from tablelog.sources.records import (
    DEFAULT_CUTOFF,
    arrived_before,
    arrived_from,
    distinct_records,
    read_topic,
)

TOPIC = "text_lines"





def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``partition, offset, position, token``."""
    records = distinct_records(
        lines.where(F.col("value").isNotNull()).select("partition", "offset", "value")
    )
    return records.select(
        "partition", "offset", F.posexplode(tokenize(F.col("value"))).alias("position", "token")
    )


def text_line_rejects(lines: DataFrame) -> DataFrame:
    """Distinct records whose value is null, with the reason."""
    rejects = distinct_records(
        lines.where(F.col("value").isNull()).select("partition", "offset", "ts")
    )
    return rejects.select("partition", "offset", "ts", F.lit("null value").alias("reason"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, count`` over every token of every distinct non-null line.

    Plan: drop repeated lines (combined map-side, then one shuffle of the
    distinct lines), tokenize after that shuffle, and count per word with a
    partial count before the word shuffle - a hot word sends one partial row
    per task.
    """
    records = distinct_records(
        lines.where(F.col("value").isNotNull()).select("partition", "offset", "value")
    )
    words = records.select(F.explode(tokenize(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-word counts to a count table (insert new words)."""
    return (
        existing.select("word", "count")
        .unionByName(batch.select("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def word_count_as_of(lines: DataFrame, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """Counts over the records that arrived strictly before ``as_of``."""
    return word_count(arrived_before(lines, as_of))


def word_count_upsert(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The table built before ``cutoff`` with the later records merged into it."""
    existing = word_count(arrived_before(lines, cutoff))
    return merge_counts(existing, word_count(arrived_from(lines, cutoff)))


def word_count_history(
    lines: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """One row per token: ``partition, offset, position, word, count`` so far.

    Lines are deduplicated first (combined map-side, so even a pile of copies
    of one line is never gathered in one task), then tokens are shuffled by
    (word, minute of ts).  Earlier minutes of the word add their totals (see
    :mod:`tablelog.operators.scans`), so a very frequent word is not counted in
    one task.
    """
    records = distinct_records(
        lines.where(F.col("value").isNotNull()).select("partition", "offset", "ts", "value")
    )
    tokens = records.select(
        "partition", "offset", "ts", F.posexplode(tokenize(F.col("value"))).alias("position", "word")
    )
    running = running_aggregate(
        tokens,
        key=["word"],
        order=["ts", "partition", "offset", "position"],
        aggs={"count": ("count", None)},
        bucket=time_bucket("ts", bucket_seconds),
    )
    return running.select("partition", "offset", "position", "word", "count")


def write_word_count_history(lines: DataFrame, output_dir: str) -> None:
    """Append the count after each word to the output log."""
    word_count_history(lines).write.mode("append").parquet(f"{output_dir}/word_count_history")


def write_word_count(lines: DataFrame, output_dir: str) -> None:
    """The batch job: counts keyed by word and the quarantine of null lines."""
    word_count(lines).write.mode("overwrite").parquet(f"{output_dir}/word_count")
    text_line_rejects(lines).write.mode("overwrite").parquet(f"{output_dir}/text_line_rejects")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, TOPIC)


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(_lines(spark, base_dir))


def run_line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_tokens(_lines(spark, base_dir))


def run_text_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_line_rejects(_lines(spark, base_dir))


def run_word_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_history(_lines(spark, base_dir))


def run_word_count_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_as_of(_lines(spark, base_dir))


def run_word_count_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_upsert(_lines(spark, base_dir))


# Reference SQL (DuckDB) stating what each word query returns.
def _tokens_sql(where: str = "TRUE") -> str:
    lowered = duckdb_lower("value")
    return f"""
    SELECT "partition", "offset", ts,
           CASE WHEN rtrim(lv, ' ') = '' AND lv <> '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(lv, ' '), ' ') END AS toks
    FROM (SELECT DISTINCT "partition", "offset", ts, {lowered} AS lv
          FROM text_lines WHERE value IS NOT NULL AND {where})
    """


def _word_count_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(toks) AS word FROM ({_tokens_sql(where)}))
    GROUP BY word
    """


WORD_COUNT_SQL = _word_count_sql()

LINE_TOKENS_SQL = f"""
SELECT "partition", "offset", (generate_subscripts(toks, 1) - 1)::INTEGER AS position,
       unnest(toks) AS token
FROM ({_tokens_sql()})
"""

TEXT_LINE_REJECTS_SQL = """
SELECT DISTINCT "partition", "offset", ts, 'null value' AS reason
FROM text_lines WHERE value IS NULL
"""

WORD_COUNT_HISTORY_SQL = f"""
SELECT "partition", "offset", position::INTEGER AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, "partition", "offset", position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM (SELECT "partition", "offset", ts, generate_subscripts(toks, 1) - 1 AS position,
             unnest(toks) AS word
      FROM ({_tokens_sql()}))
"""

WORD_COUNT_AS_OF_SQL = _word_count_sql(f"ts < {CUTOFF_SQL}")

WORD_COUNT_UPSERT_SQL = f"""
SELECT word, sum(count)::BIGINT AS count
FROM ({_word_count_sql(f"ts < {CUTOFF_SQL}")}
      UNION ALL {_word_count_sql(f"ts >= {CUTOFF_SQL}")})
GROUP BY word
"""


def write_count_batch(lines: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of lines into the word count table at ``table_dir``.

    The batch's counts go to the batch's own folder, replaced if the same batch
    is written again, so a rerun leaves the table unchanged.
    """
    word_count(lines).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_count_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The word count table: counts of all written batches added up."""
    batches = spark.read.schema("word string, count bigint, batch_id bigint").parquet(table_dir)
    return batches.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
