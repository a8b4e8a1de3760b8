"""Sources and sinks: typed and header-bound CSV loads, Parquet and CSV
dataset writes, and immutable published versions."""
