"""Correctness and shuffle tests for vectors and nearest-neighbour search."""

from pathlib import Path

import numpy as np
import pytest
from linkloom.workspace import materialize
from tests.support import frame, collect_tuples


def test_materialize_cleans_up_shuffle_files(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    tables = [
        materialize(spark.range(0, 100, 1, 1).repartition(2, "id")) for _ in range(5)
    ]
    assert len(collect_tuples(tables[-1])) == 100
    assert not list_shuffle_files() - files_before
