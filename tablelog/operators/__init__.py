"""Reusable DataFrame -> DataFrame operators over keyed records and changelogs."""

from tablelog.operators.aggregates import (
    aggregate_by_key,
    count_by_key,
    count_table_groups,
    regroup_deltas,
    table_count_changelog,
)
from tablelog.operators.ingest import ingest_json
from tablelog.operators.joins import (
    asof_join,
    asof_left_join,
    following_join,
    lookup_join,
    lookup_left_join,
    lookup_table,
)
from tablelog.operators.ranges import merge_ranges, offset_ranges, outside_ranges
from tablelog.operators.records import filter_records, flat_map_values, map_values, select_key
from tablelog.operators.scans import carry_last, previous_value, running_aggregate, time_bucket
from tablelog.operators.tables import latest_by_key, upsert_latest

__all__ = [
    "aggregate_by_key",
    "asof_join",
    "asof_left_join",
    "carry_last",
    "count_by_key",
    "count_table_groups",
    "filter_records",
    "following_join",
    "flat_map_values",
    "ingest_json",
    "latest_by_key",
    "lookup_join",
    "lookup_left_join",
    "lookup_table",
    "map_values",
    "merge_ranges",
    "offset_ranges",
    "outside_ranges",
    "previous_value",
    "regroup_deltas",
    "running_aggregate",
    "select_key",
    "table_count_changelog",
    "time_bucket",
    "upsert_latest",
]
