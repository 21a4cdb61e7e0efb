"""Sources and sinks: source tables, the CSV dialect, JDBC."""

from quayside.sources.csv import (read_csv_by_position, read_csv_inferred, read_csv_text,
                                  write_csv)
from quayside.sources.tables import read_table, register_views

__all__ = ["read_csv_by_position", "read_csv_inferred", "read_csv_text", "read_table",
           "register_views", "write_csv"]
