"""Ranges still to be fetched, against a walk through each chunk's positions."""

import pytest

from eventide.operators import chunks as C

from .brute import normalize, pages


def test_a_chunk_without_pages_is_one_range_and_answers_split_it(spark):
    # Made up for the test.
    layout = spark.createDataFrame([("r", 0, 0, 100), ("r", 1, 100, 200), ("r", 2, 200, 200)],
                                   "run_id string, chunk_id int, chunk_start_ts long, chunk_end_ts long")
    rows = [("r", 0, None, True, True, 60), ("r", 0, 60, False, False, None), ("r", 0, 40, False, False, None),
            ("r", 0, 30, False, True, 0), ("r", 0, 999, False, True, 20), ("r", 0, None, False, True, None), ("x", 0, 5, False, True, 1)]
    pages = spark.createDataFrame(rows * 2, "run_id string, chunk_id int, requested long, at_end boolean, answers boolean, next_ts long")
    got = {tuple(r) for r in C.missing_ranges(layout, pages).collect()}
    assert got == {("r", 0, 30, 60), ("r", 0, 0, 20), ("r", 1, 100, 200)}
