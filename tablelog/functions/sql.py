"""SQL text shared by the DuckDB reference queries that tests compare against.

The reference queries state each result in plain SQL over the topic tables
registered as views under their names.  DuckDB's ``lower`` maps ``İ`` to a
plain ``i`` and every capital sigma to ``σ``; the expression below first
applies the two context rules of Unicode full lowercasing (``İ`` becomes
``i`` plus U+0307; a capital sigma after a letter and not before one becomes
the final form ``ς``) so that it agrees with Spark's ``lower``.
"""

from __future__ import annotations


# Cased letters, and the case-ignorable characters the final-sigma rule skips
# (marks, format characters, modifier letters and symbols, and the word-inner
# punctuation apostrophe, period, colon, middle dot and right single quote).
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"  # '' is a quote inside SQL text


def duckdb_lower(expr: str) -> str:
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final = f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*)([^{_CASED}{_IGNORABLE}]|$)"
    final_sigma = rf"regexp_replace({dotted}, '{final}', '\1ς\2\3', 'g')"
    return f"lower({final_sigma})"


def duckdb_instant_text(ms: str) -> str:
    """``YYYY-MM-DDTHH:MM:SS[.mmm]Z`` of non-negative epoch milliseconds."""
    return (
        f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN ({ms}) % 1000 = 0 THEN 'Z' "
        f"ELSE '.' || lpad((({ms}) % 1000)::VARCHAR, 3, '0') || 'Z' END"
    )


CUTOFF_SQL = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"
