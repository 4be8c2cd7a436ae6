"""Writers and readers of the lake's Parquet tables."""
