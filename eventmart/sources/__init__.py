"""Sources and sinks: the delivery-log tables, landed CSV files and partitioned Parquet layers."""

from eventmart.sources.feed import bronze_from_feed, read_feed_files, read_feed_lines, read_table
from eventmart.sources.landing import (
    add_audit_columns,
    land_batch,
    read_bronze,
    read_landed_csv,
    write_bronze,
)
from eventmart.sources.layers import replace_partitions

__all__ = [
    "add_audit_columns",
    "bronze_from_feed",
    "land_batch",
    "read_bronze",
    "read_feed_files",
    "read_feed_lines",
    "read_landed_csv",
    "read_table",
    "replace_partitions",
    "write_bronze",
]
