"""Reading keyed logs and other inputs; writing outputs safely."""

from keyline.sources.logs import (read_table, read_log, read_log_stream,
                                  payload_rows, distinct_records)

__all__ = ["read_table", "read_log", "read_log_stream", "payload_rows",
           "distinct_records"]
