"""Keyed sampling and splitting: repeatable by key, independent of partitioning."""

import hashlib

from pyspark.sql import functions as F

from postmood.operators import sampling


def _draw(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_draw_matches_md5(spark):
    keys = ["1", "42", "007", " 42", "x"]
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    got = [r[0] for r in df.select(sampling.draw(2000, "id")).collect()]
    assert got == [_draw(2000, k) for k in keys]


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"))
    a = {r.id: r.split for r in sampling.split_by_key(df).collect()}
    b = {r.id: r.split for r in sampling.split_by_key(df.repartition(13)).collect()}
    assert a == b and len(a) == 5000
    assert set(a.values()) <= {"train", "validation", "test"}
    for k, s in list(a.items())[:200]:
        d = _draw(2000, k)
        assert s == ("train" if d < 0.98 else "validation" if d < 0.99 else "test")


def test_sample_keeps_all_rows_of_a_key(spark):
    df = spark.createDataFrame([(str(i % 50), i) for i in range(500)], "id string, n int")
    kept = sampling.sample_by_key(df).groupBy("id").count().collect()
    assert all(r["count"] == 10 for r in kept)
    assert {r.id for r in kept} == {str(k) for k in range(50) if _draw(0, str(k)) < 0.5}
