"""I/O for Parquet tables, text exports, databases and the shared working directory."""
