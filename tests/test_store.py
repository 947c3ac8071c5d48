"""The versioned table store: new versions, idempotent segments, reading while replacing."""

from flockstat.session import new_workspace
from flockstat.sources.store import TableStore


def test_versions_segments_and_replace(spark):
    store = TableStore(spark, new_workspace(spark, "test-store"))
    assert not store.exists("t")
    first = store.replace("t", spark.range(3).withColumnRenamed("id", "x"))
    assert sorted(r.x for r in first.collect()) == [0, 1, 2]
    store.append("t", spark.range(10, 12).withColumnRenamed("id", "x"), "batch-1")
    store.append("t", spark.range(10, 12).withColumnRenamed("id", "x"), "batch-1")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2, 10, 11]
    current = store.read("t")
    second = store.replace("t", current.where("x > 1"))
    assert store.versions("t") == [0, 1]
    assert sorted(r.x for r in second.collect()) == [2, 10, 11]
    assert sorted(r.x for r in store.read_version("t", 0).collect()) == [0, 1, 2, 10, 11]


def test_unfinished_versions_and_segments_are_not_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(3).withColumnRenamed("id", "x")
    store.replace("t", rows)
    (tmp_path / "t" / "v=0000000001" / "seg=base").mkdir(parents=True)
    (tmp_path / "t" / "v=0000000000" / "seg=late").mkdir(parents=True)
    assert store.current_version("t") == 0 and store.read("t", rows.schema).count() == 3
    store.append("t", rows, "more")
    assert store.read("t").count() == 6
    store.replace("t", rows.limit(1))
    assert store.current_version("t") == 2 and store.read("t").count() == 1
