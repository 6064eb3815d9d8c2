"""Landing sources (extract files as all-text tables) and Parquet sinks."""
