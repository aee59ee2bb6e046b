"""Vector codes against a plain Python version with a loop per vector."""

import hashlib
import math
import random

import numpy as np
import pytest

from postmood.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, length int"


def expected(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [math.floor(4096 * np.float64(np.float32(x))) for x in v], label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    parts = lambda v: [v[at * width : at * width + width] for at in range(8)]
    first = {i: v for i, v, _ in sorted(kept, key=lambda x: (x[0], x[1]), reverse=True)}
    books = [[parts(first[i])[at] for i in sorted(first)[:16]] for at in range(8)]

    def nearest(at, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[at]))

    for _ in range(6):
        codes = [[nearest(at, part)[1] for at, part in enumerate(parts(v))] for _, v, _ in kept]
        for at in range(8):
            for k in range(len(books[at])):
                own = [parts(v)[at] for (_, v, _), code in zip(kept, codes) if code[at] == k]
                if own:
                    books[at][k] = [sum(x) // len(own) for x in zip(*own)]
    last = [[nearest(at, part) for at, part in enumerate(parts(v))] for _, v, _ in kept]
    found = sorted((i, "".join(f"{k:02x}" for _, k in x), sum(away for away, _ in x), label) for (i, _, label), x in zip(kept, last))
    return found, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def made_up(n, length, seed):
    """Vectors in clusters, some of them equal, and broken ones."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.3) for _ in range(length)] for _ in range(9)]
    rows = [(at, [x + pick.gauss(0, 0.02) for x in pick.choice(centres)], pick.choice([None, 1, 2, 3]), "x", 1) for at in pick.sample(range(10 * n), n)]
    broken = [None, [None, *[0.1] * (length - 1)], [math.nan] * length, [math.inf, *[0.0] * (length - 1)]]
    return rows + rows[:3] + [(-at, vector, 1, "x", 1) for at, vector in enumerate(broken)] + [(10**9, [0.25] * length, 2, "x", 1)] * 50


@pytest.mark.parametrize(("n", "length", "chunk"), [(900, 64, None), (300, 8, 100), (5, 16, None)])
def test_codes_are_those_of_comparing_everything(spark, tmp_path, n, length, chunk):
    rows = made_up(n, length, n)
    table = spark.createDataFrame(rows, SCHEMA)
    if chunk:  # several chunks in a task
        table = table.coalesce(1)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.run_vector_codes(spark, str(tmp_path)).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    codes, digest = expected(rows)
    by_label = {label: sum(error for *_, error, own in codes if own == label) for label in (None, 1, 2, 3)}
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found) == [x[:3] for x in codes]
    assert sorted((r["vec_id"], r["label_error"]) for r in found) == sorted((i, by_label[label]) for i, _, _, label in codes)
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_boxes_rule_out_no_nearest_entry():
    pick = np.random.default_rng(1)
    points = np.concatenate([pick.integers(-50, 50, (400, 4)), pick.integers(900, 910, (333, 4))])
    entries = np.concatenate([pick.integers(-50, 50, (6, 4)), [[905] * 4], [[905] * 4]])
    blocks = vector_codes.Blocks.of(points[np.argsort(vector_codes.hilbert_keys(points))])
    away = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert blocks.totals(entries).tolist() == [[(away == k).sum(), *points[away == k].sum(axis=0)] for k in range(len(entries))]
    assert blocks.shortlists(entries).mean() < 0.8


def test_neighbours_on_the_curve_are_neighbours_in_the_box():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 3), axis=-1).reshape(-1, 3)
    path = grid[np.argsort(vector_codes.hilbert_keys(grid * 4369))]  # from 0 to the largest 16-bit number
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_vectors_that_do_not_fit_are_left_out(spark):
    rows = [(None, [0.5] * 8, 1, "x", 1), (3, [0.5] * 16, 1, "x", 1), (2, [0.25] * 8, None, "x", 1), (9, [], 1, "x", 1), (1, [0.1] * 7, 1, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, codebooks = vector_codes.encode_vectors(table)
    assert {row["vec_id"]: (row["code"], row["error"]) for row in coded.collect()} == {2: (b"\0" * 8, 0), None: (b"\1" * 8, 0)}
    assert codebooks.tolist() == [[[1024], [2048]]] * 8
    assert vector_codes.encode_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="must be below"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [5000.0] * 8, 1, "x", 1)], SCHEMA))
