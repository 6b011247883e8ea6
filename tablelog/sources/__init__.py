"""Record schema, readers and sinks for keyed topic dumps."""

from tablelog.sources.records import (
    LOG_ORDER,
    RECORD_ID,
    RECORD_SCHEMA,
    TOPICS,
    distinct_records,
    export_json,
    read_records,
    read_topic,
    topic_path,
    write_records,
)

__all__ = [
    "LOG_ORDER",
    "RECORD_ID",
    "RECORD_SCHEMA",
    "TOPICS",
    "distinct_records",
    "export_json",
    "read_records",
    "read_topic",
    "topic_path",
    "write_records",
]
