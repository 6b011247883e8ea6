"""Generic JSON ingest: typed columns and a rejects reason from JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelog.functions.transactions import has_field, is_json_object, parse_json


def ingest_json(
    df: DataFrame,
    fields: dict[str, str],
    required: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Parse ``value`` once and add one typed column per field plus ``reason``.

    ``fields`` maps a top-level JSON field to a Spark SQL type; a value that
    does not fit the type becomes null.  ``reason`` is ``'null value'``,
    ``'not a JSON object'`` or ``'missing <field>'`` for the first required
    field that is absent (a JSON ``null`` counts as present), else null.
    Split the result with ``reason IS NULL`` into a typed table and its
    rejects.  The typed columns come out of one generator, so a filter on
    ``reason`` cannot be pushed under the parse and re-parse the text.
    """
    keep = df.columns
    parsed = df.select("*", parse_json(F.col(value)).alias("_json"))
    j = F.col("_json")
    reason = F.when(F.col(value).isNull(), F.lit("null value")).when(
        ~is_json_object(F.col(value), j), F.lit("not a JSON object")
    )
    for name in required:
        reason = reason.when(~has_field(j, name), F.lit(f"missing {name}"))
    typed = F.struct(
        *[F.try_variant_get(j, f"$[0].{name}", kind).alias(name) for name, kind in fields.items()],
        reason.alias("reason"),
    )
    return parsed.select(*keep, F.inline(F.array(typed)))
