"""Reading and writing: export files, Parquet tables, views and the shared workspace."""
