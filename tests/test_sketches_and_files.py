"""Merged sketches of frequent names, and term and rating files read from text."""

import numpy as np
import pytest
from filing_analytics.sources import files


def test_vocabulary_folder(spark, tmp_path):
    for name, layout, text in [("a b", "one_line", " x  y\tx\r\nz "), ("c", "term_per_line", "two words \r\n\r\n\tx\rx\n"), ("d", "one_line", "")]:
        folder = tmp_path / f"name={name}" / f"layout={layout}"
        folder.mkdir(parents=True)
        (folder / "list.txt").write_bytes(text.encode())
    got = files.read_vocabulary_folder(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("a b", "x"), ("a b", "x"), ("a b", "y"), ("a b", "z"), ("c", "two words"), ("c", "x"), ("c", "x")]


def test_numbered_rating_lines(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text("1\t5,6,3.5\n2\t\n3\tuser,item,rating\n4\t1,2,3,4\t5\n")
    got = files.read_rating_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(1, 5, 6, 3.5), (2, None, None, None), (3, None, None, None), (4, 1, 2, 3.0)]
