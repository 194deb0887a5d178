"""Intermediate tables that are deleted once the results are written."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from wakeline.operators.sizing import materialize, temporary_tables


def folder_of(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_tables_of_the_block_go(spark):
    before = materialize(spark.range(3), "before")
    with ThreadPoolExecutor(1) as pool, temporary_tables(spark):
        outer = folder_of(materialize(before, "outer"))
        with temporary_tables(spark):
            inner = folder_of(materialize(before, "inner"))
        assert os.path.isdir(outer) and not os.path.exists(inner)
        elsewhere = pool.submit(materialize, spark.range(4), "elsewhere").result()
    assert not os.path.exists(outer)
    assert before.count() == 3 and elsewhere.count() == 4


def test_tables_go_after_an_error(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        folder = folder_of(materialize(spark.range(3), "failed"))
        raise ValueError("made up for the test")
    assert not os.path.exists(folder)
