"""Table-level queries over a folder of parquet tables, and the batch jobs built on them."""
