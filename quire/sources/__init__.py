"""Sources and sinks: lake tables, the Bronze JSON feed and catalog publishing."""

from quire.sources.feed import (
    classify_lines,
    feed_quarantine,
    ingest_json,
    parse_feed,
    read_json_lines,
)
from quire.sources.tables import (
    TableCheckError,
    publish_table,
    read_table,
    rewrite_table,
    verify_table,
    work_dir,
    write_table,
)

__all__ = [
    "TableCheckError",
    "classify_lines",
    "ingest_json",
    "parse_feed",
    "publish_table",
    "read_json_lines",
    "read_table",
    "rewrite_table",
    "verify_table",
    "work_dir",
    "write_table",
]
