"""Column expressions used by the pipelines; all run JVM-side inside codegen."""

from tablelog.functions.enrich import enriched_value
from tablelog.functions.text import line_tokens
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
from tablelog.functions.votes import DEFAULT_COLORS, vote_color, vote_reject_reason, vote_user

__all__ = [
    "DEFAULT_COLORS",
    "amount_value",
    "balance_json",
    "enriched_value",
    "floor_epoch",
    "instant_text",
    "instant_value",
    "line_tokens",
    "name_value",
    "parse_json",
    "time_text",
    "transaction_reject_reason",
    "vote_color",
    "vote_reject_reason",
    "vote_user",
]
