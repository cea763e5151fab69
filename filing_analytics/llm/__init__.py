"""Preparation of training corpora: deduplication, filtering, mixing, sharding and packing of documents.

Every module holds one operator on DataFrames and, at its end, the job that
applies it to the tables of a data folder.
"""
