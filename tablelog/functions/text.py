"""Tokenizer for text lines: lowercase, then split at every single space.

The split follows the rule of a Java-style ``split(" ")``: trailing empty
pieces are dropped, leading and inner empty pieces stay as the empty word, the
empty line is one empty token and a line of spaces only has no tokens.  Tabs,
newlines and punctuation stay inside tokens.  ``lower`` is Spark's built-in,
which applies Unicode full case mapping without locale tailoring (``İ`` becomes
``i`` plus U+0307, a final capital sigma becomes ``ς``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(value: Column) -> Column:
    """``array<string>`` of the tokens of a line; null for a null line."""
    lowered = F.lower(value)
    # rtrim without a trim string removes only U+0020, never tabs or newlines.
    trimmed = F.rtrim(lowered)
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == F.lit("")) & (lowered != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
