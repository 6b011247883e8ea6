"""Parsing of ``user,color`` votes.

user is the text before the first comma and color the text between the first
and the second comma (or to the end); both are lowercased, nothing is trimmed
and further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colors a vote may name unless the caller passes its own list.
DEFAULT_COLORS = ("red", "blue", "green")


def vote_user(value: Column) -> Column:
    return F.lower(F.substring_index(value, ",", 1))


def vote_color(value: Column) -> Column:
    # split_part is 1-based and gives "" past the last field: "u," -> "".
    return F.lower(F.split_part(value, F.lit(","), F.lit(2)))


def vote_reject_reason(value: Column, allowed: tuple[str, ...] = DEFAULT_COLORS) -> Column:
    """First reason a record gives no valid vote, or null for a valid vote."""
    color = vote_color(value)
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(~value.contains(","), F.lit("no comma"))
        .when(color == F.lit(""), F.lit("empty color"))
        .when(~color.isin(*allowed), F.lit("color not allowed"))
    )
