"""Tests for replacing a stored table."""

import pytest
from py4j.protocol import Py4JJavaError

from burnish.storage import replacing, save
from tests.helpers import assert_rows


def test_original_table_is_restored_when_staging_rename_fails(spark, table, tmp_path):
    path = str(tmp_path / "customers")
    save(table("n int", 1, 2), path)
    # Nothing is written to the staging path, so the second of the two renames fails.
    with pytest.raises((OSError, Py4JJavaError)), replacing(spark, path):
        pass
    assert_rows(spark.read.parquet(path), [(1,), (2,)])
