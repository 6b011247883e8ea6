"""tablelog: keyed event streams and changelog tables on Spark.

The package turns raw dumps of keyed topics (partition, offset, ts, key, value)
into the tables and histories that a stream-processing application keeps:
running word counts, users per current favorite color, account balances and
purchases enriched from a changing profile table.  Every job is declared with
the DataFrame API so Catalyst and Tungsten plan it; no record of a topic passes
through Python.

Layout:

* ``sources``   - declared record schema, readers, dedup, sinks.
* ``functions`` - column expressions: tokenizer, vote parser, JSON ingest, formats.
* ``operators`` - reusable DataFrame -> DataFrame operators (tables, scans, joins).
* ``plans``     - the batch pipelines, one module per domain.
* ``streaming`` - Structured Streaming forms of the pipelines.
"""

from tablelog.session import build_session, work_root

__all__ = ["build_session", "work_root"]
