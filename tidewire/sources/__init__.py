"""Sources and sinks: topic logs, archives and layer tables."""

from tidewire.sources.backfill import read_jsonl_lines, read_line_table
from tidewire.sources.tables import (
    append_table,
    compact_table,
    count_files,
    overwrite_table,
    publish_view,
    read_parquet_tree,
    read_table,
    read_table_stream,
)
from tidewire.sources.topics import read_topic, read_topic_stream

__all__ = [
    "append_table",
    "compact_table",
    "count_files",
    "overwrite_table",
    "publish_view",
    "read_jsonl_lines",
    "read_line_table",
    "read_parquet_tree",
    "read_table",
    "read_table_stream",
    "read_topic",
    "read_topic_stream",
]
