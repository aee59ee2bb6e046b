"""Repeatable, keyed sampling and splitting.

``DataFrame.sample``/``randomSplit`` pick rows by their position in a
partition, so a seed alone does not make them repeatable across clusters.
Here the draw is a pure function of a seed and a key: the first eight hex
digits of ``md5("<seed>:<key>")`` over 2^32. All rows with one key land on
the same side, whatever the partitioning, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_SAMPLE_SEED = 0
TRAINING_SAMPLE_FRACTION = 0.5
SPLIT_SEED = 2000
SPLIT_WEIGHTS = (0.98, 0.01, 0.01)
SPLIT_NAMES = ("train", "validation", "test")


def draw(seed, key: Column | str) -> Column:
    """Uniform number in [0, 1) determined by ``seed`` and ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def sample_by_key(
    df: DataFrame, fraction: float = TRAINING_SAMPLE_FRACTION, seed=TRAINING_SAMPLE_SEED, key: str = "id"
) -> DataFrame:
    """Keep rows with ``draw(seed, key) < fraction``."""
    return df.filter(draw(seed, key) < fraction)


def split_label(
    key: Column | str, weights=SPLIT_WEIGHTS, seed=SPLIT_SEED, names=SPLIT_NAMES
) -> Column:
    """The split each key belongs to: cumulative weight ranges of the draw."""
    d = draw(seed, key)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(d < b, name) if expr is None else expr.when(d < b, name)
    return expr.otherwise(names[len(bounds)]) if expr is not None else F.lit(names[0])


def split_by_key(
    df: DataFrame, weights=SPLIT_WEIGHTS, seed=SPLIT_SEED, key: str = "id", names=SPLIT_NAMES
) -> DataFrame:
    """Add a ``split`` column assigning each row to train, validation or test."""
    return df.withColumn("split", split_label(key, weights, seed, names))


def split_frames(df: DataFrame, weights=SPLIT_WEIGHTS, seed=SPLIT_SEED, key: str = "id", names=SPLIT_NAMES):
    """The disjoint frames of a keyed split, in the order of ``names``."""
    label = split_label(key, weights, seed, names)
    return tuple(df.filter(label == n) for n in names)
