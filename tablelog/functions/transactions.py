"""JSON transaction ingest and the balance record format.

A transaction value is JSON text such as
``{"name":"Ann","amount":42,"time":"2026-03-04T10:11:12.345Z"}``.  It is parsed
once into a VARIANT (``try_parse_json``), so a missing field (SQL NULL) can be
told apart from a JSON ``null`` (a variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant as the producer writes it: seconds, optional 1-9 digit
# fraction, then Z.
INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

# Decimal numbers as text.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Text of an instant: milliseconds shown unless they are zero.
_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_json(value: Column) -> Column:
    """The text as first element of an array whose second one is a checksum of the text.

    The parser ignores what follows the first complete value, and text with a
    comma could add values of its own.  Either moves or hides the checksum, and
    :func:`is_json_object` sees that.
    """
    checksum = F.crc32(value).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), checksum, F.lit("]")))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.crc32(value)
    more = F.try_variant_get(parsed, "$[2]", "variant").isNotNull()
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    return F.coalesce(whole & ~more & kind.startswith("OBJECT"), F.lit(False))


def has_field(parsed: Column, field: str) -> Column:
    # Cast to variant keeps a JSON null as a (non-SQL-null) variant null.
    return F.try_variant_get(parsed, f"$[0].{field}", "variant").isNotNull()


def amount_value(parsed: Column) -> Column:
    """Amount as a 64-bit integer, coerced the way a lenient JSON reader does.

    Numbers truncate toward zero, numeric text is read and truncated, true is 1,
    false 0, anything else (JSON null, other text, objects) is 0.
    """
    amount = F.try_variant_get(parsed, "$[0].amount", "variant")
    text = F.try_variant_get(amount, "$", "string")
    # Casts also read texts such as "7d" or "0x10p0", which are no numbers here.
    number = F.when(text.rlike(NUMBER_PATTERN), F.trim(text))
    exact = F.regexp_extract(number, r"\A[+-]?\d+(?=(\.\d*)?\z)", 0).try_cast("bigint")
    from_text = F.coalesce(exact, number.try_cast("double").try_cast("bigint"))
    # try_cast of a finite double truncates toward zero; NaN and overflow give null.
    from_value = F.coalesce(
        F.try_variant_get(amount, "$", "bigint"),
        F.try_variant_get(amount, "$", "double").try_cast("bigint"),
    )
    is_text = F.schema_of_variant(amount) == "STRING"
    return F.coalesce(F.when(is_text, from_text).otherwise(from_value), F.lit(0).cast("bigint"))


def time_text(parsed: Column) -> Column:
    """The ``time`` field as text.  Only JSON text can have the instant shape,
    so numbers or booleans read as text are rejected by the shape check later."""
    return F.try_variant_get(parsed, "$[0].time", "string")


def instant_value(text: Column) -> Column:
    """Instant of a well-shaped ISO text, truncated to milliseconds; null if bad.

    The shape is checked first: Spark would also accept a bare date, which is not
    an instant.  ``try_to_timestamp`` then rejects impossible calendar dates.
    """
    ts = F.when(text.rlike(INSTANT_PATTERN), F.try_to_timestamp(text))
    return F.timestamp_millis(F.unix_millis(ts))


def name_value(parsed: Column) -> Column:
    is_text = F.schema_of_variant(F.try_variant_get(parsed, "$[0].name", "variant")) == F.lit("STRING")
    return F.when(is_text, F.try_variant_get(parsed, "$[0].name", "string"))


def transaction_reject_reason(key: Column, value: Column, parsed: Column, time: Column) -> Column:
    """First reason a record cannot be applied to a balance, null when valid."""
    return (
        F.when(key.isNull(), F.lit("null key"))
        .when(value.isNull(), F.lit("null value"))
        .when(~is_json_object(value, parsed), F.lit("not a JSON object"))
        .when(~has_field(parsed, "amount"), F.lit("missing amount"))
        .when(~has_field(parsed, "time"), F.lit("missing time"))
        .when(time.isNull(), F.lit("bad time"))
    )


def instant_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmmZ`` in UTC, ``.mmm`` left out when it is zero.

    The wall time is counted from the epoch in UTC, so the text depends neither
    on the session time zone nor on its clock changes.
    """
    since = F.make_dt_interval(secs=(F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    utc = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + since
    return F.regexp_replace(F.date_format(utc, _MILLIS_FORMAT), r"\.000Z\z", "Z")


def floor_epoch(ts: Column) -> Column:
    """A balance time never lies before 1970-01-01T00:00:00Z."""
    return F.greatest(ts, F.timestamp_millis(F.lit(0)))


def balance_json(count: Column, balance: Column, time_text_col: Column) -> Column:
    """Compact ``{"count":C,"balance":B,"time":"T"}``."""
    return F.to_json(
        F.struct(count.alias("count"), balance.alias("balance"), time_text_col.alias("time"))
    )
