"""Whole jobs: each reads the tables under ``tables_dir`` (``<name>.parquet``)
and returns its result as a DataFrame.  Jobs that write (reports, tables,
message sinks, streams) write under the session's checkpoint folder and
return what they wrote, read back."""
