"""Output that is replaced as a whole."""

import os
import tempfile

import pytest
from gavel.sources.versions import latest_version, publish


def test_the_latest_whole_version_is_read(spark):
    folder = tempfile.mkdtemp(prefix="gavel-versions-")
    with pytest.raises(FileNotFoundError):
        latest_version(spark, folder)
    for n in (3, 5):
        publish(spark, folder, lambda path: spark.range(n).write.parquet(path))
        assert spark.read.parquet(latest_version(spark, folder)).count() == n

    def stops(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped midway")
    with pytest.raises(RuntimeError):
        publish(spark, folder, stops)
    assert spark.read.parquet(latest_version(spark, folder)).count() == 5
