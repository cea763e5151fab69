"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the job's result as a DataFrame. Jobs with side
effects (stores, indexes, text files) write under a fresh folder of the
cluster's shared checkpoint location and return what they wrote, read back.
"""
