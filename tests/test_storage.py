"""Scratch tables are deleted with their block, and nothing else is."""

from pathlib import Path

import pytest

from taskgrid.storage import materialize, scratch_tables


def folder_of(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scratch_tables_go_with_their_block(spark, tmp_path):
    before = materialize(spark.range(3), "before")
    with scratch_tables(spark):
        made = materialize(spark.range(5), "made")
        folder = folder_of(made)
        made.write.parquet(f"{tmp_path}/result")
    assert not folder.exists()
    assert before.count() == 3
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_scratch_tables_go_after_an_error(spark):
    with pytest.raises(ValueError), scratch_tables(spark):
        folder = folder_of(materialize(spark.range(5), "made"))
        raise ValueError
    assert not folder.exists()
