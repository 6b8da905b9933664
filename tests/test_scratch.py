"""Tests that scratch tables are cleaned up when the scope that created them exits."""

from pathlib import Path

import pytest

from tillstar.scratch import materialize, create_scratch_folder, scratch_scope


def test_scope_removes_only_its_own_directories(spark):
    def check_exists(*paths):
        return [Path(path).exists() for path in paths]

    unscoped_dir = create_scratch_folder(spark, "before")
    with scratch_scope():
        outer_dir = create_scratch_folder(spark, "outer")
        with scratch_scope():
            inner_dir = create_scratch_folder(spark, "inner")
            materialize(spark.range(3), "numbers").write.parquet(f"{unscoped_dir}/copy")
        assert check_exists(unscoped_dir, outer_dir, inner_dir) == [True, True, False]
    assert check_exists(
        unscoped_dir, outer_dir, create_scratch_folder(spark, "after")
    ) == [True, False, True]
    assert spark.read.parquet(f"{unscoped_dir}/copy").count() == 3


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError), scratch_scope():
        scratch_dir = create_scratch_folder(spark, "doomed")
        raise RuntimeError
    assert not Path(scratch_dir).exists()
