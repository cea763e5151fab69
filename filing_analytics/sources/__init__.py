"""Readers and writers: Parquet tables, text, document collections, wide-column cells,
JDBC tables, catalog partitions and a batched search-index sink."""
