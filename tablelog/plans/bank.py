"""Account balances over the ``bank_transactions`` topic.

Values are JSON transactions.  A record is a valid transaction when its key is
set and its value is one JSON object with an ``amount`` field and a ``time``
field holding an ISO instant; everything else goes to a quarantine table with
the first reason that applies.  Amounts are coerced leniently (see
:func:`tablelog.functions.transactions.amount_value`).

A balance is kept per record key (the JSON ``name`` is never used): the number
of transactions, the sum of amounts and the latest transaction time, never
before the epoch.  Late transactions add to count and balance but never move
the time back.  Balances are exported as keyed JSON records
``{"count":C,"balance":B,"time":"T"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.functions.transactions import (
    amount_value,
    balance_json,
    floor_epoch,
    instant_text,
    instant_value,
    name_value,
    parse_json,
    time_text,
    transaction_reject_reason,
)
from tablelog.functions.sql import CUTOFF_SQL, duckdb_instant_text
from tablelog.operators.scans import (
    DEFAULT_BUCKET_SECONDS,
    running_aggregate,
    time_bucket,
)
from tablelog.session import allow_repeated_fields
from tablelog.sources.records import (
    DEFAULT_CUTOFF,
    arrived_before,
    arrived_from,
    distinct_records,
    export_json,
    read_topic,
)

TOPIC = "bank_transactions"

BALANCE_COLUMNS = ["key", "count", "balance", "time", "value"]


def ingest_transactions(records: DataFrame) -> DataFrame:
    """Parse every record once: typed fields plus ``reason`` (null when valid).

    The typed columns come out of a single ``inline`` over the parsed value.
    A filter on ``reason`` cannot be pushed below that generator, so the JSON
    is parsed exactly once per record; a plain projection would let the
    optimizer push the filter under it and re-parse the text for every field
    the reason looks at.  In a batch plan repeated records are dropped before
    the parse: copies merge within each scan task, and the shuffle spreads the
    parsing over many tasks.
    """
    columns = records.select("partition", "offset", "ts", "key", "value")
    # A stream drops repeated records at its source, by their identity.
    parsed = (columns if records.isStreaming else distinct_records(columns)).select(
        "partition", "offset", "ts", "key", "value", parse_json(F.col("value")).alias("_json")
    )
    j = F.col("_json")
    time = instant_value(time_text(j))
    typed = F.struct(
        name_value(j).alias("name"),
        amount_value(j).alias("amount"),
        time.alias("time"),
        transaction_reject_reason(F.col("key"), F.col("value"), j, time).alias("reason"),
    )
    return parsed.select(
        "partition", "offset", "ts", "key", "value", F.inline(F.array(typed))
    )


def _valid(records: DataFrame) -> DataFrame:
    return ingest_transactions(records).where(F.col("reason").isNull())


def transactions_typed(records: DataFrame) -> DataFrame:
    """Valid transactions: ``partition, offset, ts, key, name, amount, time``."""
    return _valid(records).select("partition", "offset", "ts", "key", "name", "amount", "time")


def transaction_rejects(records: DataFrame) -> DataFrame:
    """Invalid records: ``partition, offset, ts, key, value, reason``."""
    rejects = ingest_transactions(records).where(F.col("reason").isNotNull())
    return rejects.select("partition", "offset", "ts", "key", "value", "reason")


def balance_state(records: DataFrame) -> DataFrame:
    """Per key: ``count``, ``balance`` and ``max_time`` (raw, not floored)."""
    return state_of(_valid(records))


def state_of(valid: DataFrame) -> DataFrame:
    """The balance state of valid transactions."""
    return valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.max("time").alias("max_time"),
    )


def format_balances(state: DataFrame) -> DataFrame:
    """Balance rows from raw state: floored time text and the JSON record."""
    return format_balance_rows(state, F.col("count"), F.col("balance"), F.col("max_time")).select(
        *BALANCE_COLUMNS
    )


def format_balance_rows(
    df: DataFrame, count: Column, balance: Column, max_time: Column
) -> DataFrame:
    """Replace count/balance/max_time with the balance columns and JSON value."""
    text = instant_text(floor_epoch(max_time))
    return df.select(
        "*",
        count.cast("bigint").alias("_count"),
        balance.cast("bigint").alias("_balance"),
        text.alias("_time"),
    ).select(
        *[c for c in df.columns if c not in ("count", "balance", "time", "value", "max_time")],
        F.col("_count").alias("count"),
        F.col("_balance").alias("balance"),
        F.col("_time").alias("time"),
        balance_json(F.col("_count"), F.col("_balance"), F.col("_time")).alias("value"),
    )


def bank_balance(records: DataFrame) -> DataFrame:
    """``key, count, balance, time, value`` per account key.

    Plan: the JSON is parsed once per record, the narrow typed rows are
    deduplicated (combined map-side), then count/sum/max are combined
    map-side before the shuffle by key, so a hot account sends one partial
    row per task.
    """
    return format_balances(balance_state(records))


def merge_balances(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two raw balance states: add counts and amounts, keep the later time."""
    cols = ["key", "count", "balance", "max_time"]
    return (
        existing.select(*cols)
        .unionByName(batch.select(*cols))
        .groupBy("key")
        .agg(
            F.sum("count").alias("count"),
            F.sum("balance").alias("balance"),
            F.max("max_time").alias("max_time"),
        )
    )




def bank_balance_as_of(records: DataFrame, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """Balances from the records that arrived strictly before ``as_of``."""
    return bank_balance(arrived_before(records, as_of))


def bank_balance_upsert(records: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The balance table built before ``cutoff`` with the later batch merged in."""
    merged = merge_balances(
        balance_state(arrived_before(records, cutoff)),
        balance_state(arrived_from(records, cutoff)),
    )
    return format_balances(merged)


def bank_balance_history(
    records: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Balance after every valid transaction, in log order per key.

    The running count/sum/max is computed per (key, minute of ts) and the
    totals of earlier minutes are added, so the busiest account is spread over
    many tasks (see :mod:`tablelog.operators.scans`).
    """
    running = running_aggregate(
        _valid(records).select("partition", "offset", "ts", "key", "amount", "time"),
        key=["key"],
        order=["ts", "partition", "offset"],
        aggs={"count": ("count", None), "balance": ("sum", "amount"), "max_time": ("max", "time")},
        bucket=time_bucket("ts", bucket_seconds),
    )
    return format_history(running)


def format_history(running: DataFrame) -> DataFrame:
    """History rows from each transaction's raw running state."""
    rows = running.select("partition", "offset", "key", "count", "balance", "max_time")
    out = format_balance_rows(rows, F.col("count"), F.col("balance"), F.col("max_time"))
    return out.select("partition", "offset", *BALANCE_COLUMNS)


def daily_statement(records: DataFrame) -> DataFrame:
    """``key, day, count, amount, balance`` for each day on which an account was used.

    A transaction belongs to the UTC day of its own time, so a late one changes that
    day and the balance of all later ones.  Only the sums of days are put in order,
    not the transactions.
    """
    # Days are counted from the epoch, whatever the session's time zone is.
    day = F.date_from_unix_date(F.floor(F.unix_micros("time") / 86_400_000_000).cast("int"))
    days = _valid(records).groupBy("key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("amount")
    )
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum("amount").over(so_far))


def write_daily_statement(records: DataFrame, output_dir: str) -> None:
    """The statements as a table sorted by account and day."""
    rows = daily_statement(records).repartitionByRange("key", "day").sortWithinPartitions("key", "day")
    rows.write.mode("overwrite").parquet(f"{output_dir}/daily_statement")


def account_reconciliation(records: DataFrame) -> DataFrame:
    """Accounts whose transactions differ by record key and by the name inside.

    ``account, key_count, key_balance, name_count, name_balance``, for every text
    that is the key of a transaction with another name, or the reverse.
    """
    side = lambda account, by_key: F.struct(F.col(account).alias("account"), F.lit(by_key).alias("by_key"))
    each = _valid(records).select(
        "amount", (~F.col("key").eqNullSafe(F.col("name"))).alias("apart"), F.inline(F.array(side("key", True), side("name", False)))
    )
    count = lambda rows: F.count_if(rows)
    total = lambda rows: F.sum(F.when(rows, F.col("amount")).otherwise(F.lit(0).cast("bigint")))
    by_key, by_name = F.col("by_key"), ~F.col("by_key")
    sums = each.where("account is not null").groupBy("account").agg(
        count(by_key).alias("key_count"), total(by_key).alias("key_balance"),
        count(by_name).alias("name_count"), total(by_name).alias("name_balance"),
        F.bool_or("apart").alias("apart"),
    )
    return sums.where("apart").drop("apart")


def write_bank_balance(records: DataFrame, output_dir: str) -> None:
    """The batch job: typed rows, quarantine, balance table and JSON export.

    Each record is parsed once; later outputs read the ones before them.
    """
    spark = records.sparkSession
    ingested = ingest_transactions(records)
    ingested.write.mode("overwrite").parquet(f"{output_dir}/ingested")
    ingested = spark.read.schema(ingested.schema).parquet(f"{output_dir}/ingested")
    valid = ingested.where(F.col("reason").isNull()).drop("value", "reason")
    valid.write.mode("overwrite").parquet(f"{output_dir}/transactions")
    rejects = ingested.where(F.col("reason").isNotNull())
    rejects.drop("name", "amount", "time").write.mode("overwrite").parquet(f"{output_dir}/rejects")
    balances = format_balances(state_of(valid))
    balances.write.mode("overwrite").parquet(f"{output_dir}/balances")
    balances = spark.read.schema(balances.schema).parquet(f"{output_dir}/balances")
    balances.select("key", "value").write.mode("overwrite").json(f"{output_dir}/export")


def write_bank_balance_history(records: DataFrame, output_dir: str) -> None:
    """Append the balance after each transaction to the output log."""
    bank_balance_history(records).write.mode("append").parquet(f"{output_dir}/balance_history")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    allow_repeated_fields(spark)
    return read_topic(spark, base_dir, TOPIC)


def run_bank_transactions_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions_typed(_records(spark, base_dir))


def run_bank_transaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_rejects(_records(spark, base_dir))


def run_bank_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_balance(_records(spark, base_dir))


def run_bank_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_balance_history(_records(spark, base_dir))


def run_bank_balance_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_balance_as_of(_records(spark, base_dir))


def run_bank_balance_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_balance_upsert(_records(spark, base_dir))


def run_bank_daily_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_statement(_records(spark, base_dir))


def run_bank_account_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_reconciliation(_records(spark, base_dir))


# Reference SQL (DuckDB) stating what each balance query returns.
def _ingest_sql(where: str = "TRUE") -> str:
    shaped = r"regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')"
    secs = "epoch_ms(try_cast(substr(t, 1, 19) || 'Z' AS TIMESTAMPTZ))"
    frac = "coalesce(try_cast(rpad(substr(t, 21, 3), 3, '0') AS BIGINT), 0)"
    return f"""
    SELECT "partition", "offset", ts, key, value, name, amount_raw, time_ms,
      CASE WHEN key IS NULL THEN 'null key'
           WHEN value IS NULL THEN 'null value'
           WHEN j IS NULL THEN 'not a JSON object'
           WHEN json_extract(j, '$.amount') IS NULL THEN 'missing amount'
           WHEN json_extract(j, '$.time') IS NULL THEN 'missing time'
           WHEN time_ms IS NULL THEN 'bad time' END AS reason
    FROM (
      SELECT *,
        CASE WHEN json_type(j, '$.time') = 'VARCHAR' AND {shaped}
                  AND try_cast(substr(t, 1, 19) || 'Z' AS TIMESTAMPTZ) IS NOT NULL
             THEN {secs} + CASE WHEN length(t) > 20 THEN {frac} ELSE 0 END END AS time_ms,
        CASE json_type(j, '$.amount')
          WHEN 'BIGINT' THEN try_cast(json_extract(j, '$.amount') AS BIGINT)
          WHEN 'UBIGINT' THEN try_cast(json_extract(j, '$.amount') AS BIGINT)
          WHEN 'DOUBLE' THEN try_cast(trunc(json_extract(j, '$.amount')::DOUBLE) AS BIGINT)
          WHEN 'VARCHAR' THEN try_cast(trunc(try_cast(json_extract_string(j, '$.amount')
                                                     AS DOUBLE)) AS BIGINT)
          WHEN 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.amount')::BOOLEAN THEN 1 ELSE 0 END
        END AS amount_raw,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR'
             THEN json_extract_string(j, '$.name') END AS name
      FROM (SELECT *, json_extract_string(j, '$.time') AS t
            FROM (SELECT DISTINCT "partition", "offset", ts, key, value,
                         CASE WHEN json_valid(value) THEN
                           CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END)
                                     = 'OBJECT' THEN value END END AS j
                  FROM bank_transactions WHERE {where})))
    """


def _valid_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT "partition", "offset", ts, key, name, coalesce(amount_raw, 0)::BIGINT AS amount, time_ms
    FROM ({_ingest_sql(where)}) WHERE reason IS NULL
    """


def _balance_sql(counts: str, balance: str, max_ms: str, source: str, extra: str = "") -> str:
    ms = f"greatest({max_ms}, 0)"
    text = duckdb_instant_text(ms)
    return f"""
    SELECT {extra} key, {counts}::BIGINT AS count, {balance}::BIGINT AS balance, {text} AS time,
           '{{"count":' || {counts}::BIGINT || ',"balance":' || {balance}::BIGINT
             || ',"time":"' || {text} || '"}}' AS value
    FROM {source}
    """


BANK_TRANSACTIONS_TYPED_SQL = f"""
SELECT "partition", "offset", ts, key, name, amount, make_timestamp(time_ms * 1000) AS time
FROM ({_valid_sql()})
"""

BANK_TRANSACTION_REJECTS_SQL = f"""
SELECT "partition", "offset", ts, key, value, reason FROM ({_ingest_sql()}) WHERE reason IS NOT NULL
"""


def _state_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT key, count(*) AS c, sum(amount) AS b, max(time_ms) AS m
    FROM ({_valid_sql(where)}) GROUP BY key
    """


BANK_DAILY_STATEMENT_SQL = f"""
SELECT key, day, count, amount, (sum(amount) OVER (PARTITION BY key ORDER BY day))::BIGINT AS balance
FROM (SELECT key, make_timestamp(time_ms * 1000)::DATE AS day, count(*) AS count, sum(amount)::BIGINT AS amount
      FROM ({_valid_sql()}) GROUP BY ALL)
"""

BANK_ACCOUNT_RECONCILIATION_SQL = f"""
WITH t AS (SELECT key, name, amount, key IS DISTINCT FROM name AS apart FROM ({_valid_sql()})),
s AS (SELECT key AS account, apart, 1 AS k, amount AS ka, 0 AS n, 0 AS na FROM t
      UNION ALL SELECT name, apart, 0, 0, 1, amount FROM t WHERE name IS NOT NULL)
SELECT account, sum(k)::BIGINT AS key_count, sum(ka)::BIGINT AS key_balance,
       sum(n)::BIGINT AS name_count, sum(na)::BIGINT AS name_balance
FROM s GROUP BY account HAVING bool_or(apart)
"""

BANK_BALANCE_SQL = _balance_sql("c", "b", "m", f"({_state_sql()})")

BANK_BALANCE_AS_OF_SQL = _balance_sql("c", "b", "m", f"({_state_sql(f'ts < {CUTOFF_SQL}')})")

BANK_BALANCE_UPSERT_SQL = _balance_sql(
    "c",
    "b",
    "m",
    f"""(SELECT key, sum(c) AS c, sum(b) AS b, max(m) AS m
        FROM ({_state_sql(f'ts < {CUTOFF_SQL}')}
              UNION ALL {_state_sql(f'ts >= {CUTOFF_SQL}')})
        GROUP BY key)""",
)

BANK_BALANCE_HISTORY_SQL = _balance_sql(
    "c",
    "b",
    "m",
    f"""(SELECT "partition", "offset", key,
          count(*) OVER w AS c, sum(amount) OVER w AS b, max(time_ms) OVER w AS m
        FROM ({_valid_sql()})
        WINDOW w AS (PARTITION BY key ORDER BY ts, "partition", "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
    extra='"partition", "offset",',
)


STATE_SCHEMA = "key string, count bigint, balance bigint, max_time timestamp"


def write_balance_batch(records: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of transactions into the balance table at ``table_dir``.

    The batch's per-key count, sum and latest time go to the batch's own
    folder, replaced if the same batch is written again: a rerun of a batch
    leaves the table unchanged.
    """
    balance_state(records).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_balance_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Balances over all written batches: counts and amounts added, latest time kept."""
    batches = spark.read.schema(f"{STATE_SCHEMA}, batch_id bigint").parquet(table_dir)
    merged = batches.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.sum("balance").alias("balance"),
        F.max("max_time").alias("max_time"),
    )
    return format_balances(merged)


def bank_balance_export(records: DataFrame) -> DataFrame:
    """The balance output log: one keyed JSON record ``key, value`` per account."""
    return export_json(
        bank_balance(records).select("key", "count", "balance", "time"),
        "key",
        ["count", "balance", "time"],
    )


def run_bank_balance_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_balance_export(_records(spark, base_dir))


BANK_BALANCE_EXPORT_SQL = f"SELECT key, value FROM ({BANK_BALANCE_SQL})"
