"""Versions of stored layers: readers get the newest complete one."""

import os

import pytest

from barforge.plans import cleaning
from barforge.plans.layers import (KEPT_VERSIONS, layer_path, new_version, newest_version, publish_layer, read_newest,
                                   versions, write_layer)


def numbers(df):
    return sorted(r[0] for r in df.collect())


def test_readers_get_the_newest_version_and_older_results_stay_readable(spark, tmp_path):
    layer = str(tmp_path / "layer")
    with pytest.raises(FileNotFoundError):
        read_newest(spark, layer)
    first = publish_layer(spark.range(1), layer)
    second = publish_layer(spark.range(2), layer)
    assert numbers(read_newest(spark, layer)) == [0, 1]
    assert numbers(first) == [0] and numbers(second) == [0, 1]
    assert len(versions(spark, layer)) == 2


def test_a_failed_write_leaves_the_version_in_use(spark, tmp_path):
    layer = str(tmp_path / "layer")
    publish_layer(spark.range(1), layer)
    with pytest.raises(RuntimeError):
        with new_version(spark, layer) as path:
            write_layer(spark.range(5), f"{path}/one_of_two_tables")
            raise RuntimeError("the second table fails")
    assert numbers(read_newest(spark, layer)) == [0]
    assert os.listdir(f"{layer}/versions") == [os.path.basename(newest_version(spark, layer))]


def test_own_superseded_versions_go_and_those_of_others_stay(spark, tmp_path):
    layer = str(tmp_path / "layer")
    # A version of another run, with a clock far ahead of this one's.
    spark.range(9).write.parquet(f"{layer}/versions/other")
    os.makedirs(f"{layer}/published")
    open(f"{layer}/published/{9 * 10**18:020d}-other", "w").close()
    for n in range(1, KEPT_VERSIONS + 3):
        publish_layer(spark.range(n), layer)
        assert len(numbers(read_newest(spark, layer))) == n
    assert len(versions(spark, layer)) == KEPT_VERSIONS + 1
    assert len(numbers(spark.read.parquet(f"{layer}/versions/other"))) == 9


def test_a_second_run_of_a_job_replaces_its_layer(spark, sf0001):
    layer = layer_path(spark, sf0001, "clean_bars", "clean")
    held = cleaning.clean_bars(spark, sf0001)
    before = newest_version(spark, layer)
    again = cleaning.clean_bars(spark, sf0001)
    assert newest_version(spark, layer) != before
    assert held.count() == again.count() == read_newest(spark, layer).count() > 0
