"""Spark jobs for tables and text extracted from company filings.

The library is a set of DataFrame functions that compose with
``DataFrame.transform``:

* ``operators`` - the data work: flattening and fingerprinting table
  documents, vocabulary rules, issuer joins, revenue grid merging, text
  weighting, naive Bayes, ALS, k-means and graph analytics.
* ``functions`` - reusable column expressions (Java string hash, token
  splitting, character cleaning).
* ``sources`` - readers and writers: Parquet tables, delimited text, document
  dumps, a document store, a wide-column store, a search index, JDBC and
  partitioned catalog tables.
* ``plans`` - whole jobs over a folder of input tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - the incremental forms of the index and mention-count jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
