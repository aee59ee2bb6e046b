"""Similar documents and shards against plain Python versions."""

import random

import numpy as np
from pyspark.sql import functions as F
from rows import ODD, documents, words

from postmood.llm import sharding, similarity
from postmood.llm.text_arrays import mix


def sets(texts):
    split = [(text or "").encode().split() for text in texts]
    return [{tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set() for own in split]


def expected(texts):
    """Links by comparing all pairs, and classes by following them."""
    own = sets(texts)
    linked = [[j for j, b in enumerate(own) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(own)]
    found = {}
    for i in range(len(texts)):
        if i not in found:
            todo = [i]
            while todo:
                at = todo.pop()
                if at not in found:
                    found[at] = i
                    todo += linked[at]
    return {i: (found[i], len(linked[i])) for i in range(len(texts))}


def varied(base, pick, changes):
    own = list(base)
    for _ in range(changes):
        own[pick.randrange(len(own))] = f"new{pick.randrange(10**6)}"
    return " ".join(own)


def group_texts():
    pick = random.Random(6)
    texts = [*ODD[:8], "one", "x y z", "x  y\nz"]
    for seed in range(12):
        base = words(200, seed)
        texts += [varied(base, pick, pick.randrange(6)) for _ in range(8)]
    texts += [" ".join(words(100, 50))] * 20
    passage = words(60, 60)
    return texts + [" ".join(words(100, 100 + seed) + passage) for seed in range(90)]


def test_every_link_is_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LARGE", 16)
    texts = group_texts()
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.similar(documents(spark, texts).repartition(3)).collect()}
    assert found == expected(texts)


def test_no_link_is_left_to_chance(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LARGE", 1)  # every bucket is split as often as can be
    texts = []
    for at in range(6000):
        own = [f"{at}-{word}" for word in range(54)]
        texts += [" ".join(own[:44]), " ".join(own)]  # 40 runs of 50 are shared
    rows = similarity.similar(documents(spark, texts)).collect()
    assert [r["doc_id"] for r in rows if (r["class_id"], r["n_links"]) != (r["doc_id"] // 2 * 2, 1)] == []


def test_sets_that_are_alike_share_a_part():
    pick = np.random.default_rng(1)
    sets = []
    for size in [*range(1, 60), 300, 3000] * 20:
        tokens = np.unique(mix(pick.integers(1, 1 << 62, 2 * size).astype(np.uint64)))
        gone = int(pick.integers(0, size // 5 + 1))
        more = (size - gone) * 5 // 4 - size  # as many as may be added
        sets += [tokens[:size], tokens[gone : size + max(0, more)]]
    text, part = similarity._parts(np.concatenate(sets), np.array([len(own) for own in sets]))
    for at in range(0, len(sets), 2):
        assert len(np.intersect1d(part[text == at], part[text == at + 1]))


def test_large_groups_hang_together_through_leaders(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 40)
    monkeypatch.setattr(similarity, "SKETCH_BLOCK", 40)
    monkeypatch.setattr(similarity, "LARGE", 16)
    pick = random.Random(7)
    base, drift = words(150, 1), words(900, 2)
    texts = [varied(base, pick, pick.randrange(5)) for _ in range(300)]  # most pairs are alike
    texts += [" ".join(drift[at * 4 : at * 4 + 150]) for at in range(180)]  # each only like its neighbours
    texts += [" ".join(words(150, 100 + seed)) for seed in range(50)]
    own = sets(texts)
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if len(own[i] & own[j]) >= 0.8 * len(own[i] | own[j])]
    rows = {r["doc_id"]: r for r in similarity.similar(documents(spark, texts)).collect()}
    together = sum(rows[i]["class_id"] == rows[j]["class_id"] for i, j in alike)
    assert together >= 0.98 * len(alike) and len(alike) > 20_000
    assert all(r["class_id"] == i for i, r in rows.items() if i >= 480)
    assert {rows[i]["class_id"] for i in range(300, 480)} == {300}
    links = [0] * len(texts)
    for pair in alike:
        for i in pair:
            links[i] += 1
    assert [rows[i]["n_links"] for i in range(len(texts))] == links


def test_dealt_rows_double_with_a_group(spark):
    def dealt(size, most):
        members = spark.range(size).select(F.xxhash64("id").alias("copy"), F.lit(5).alias("path"), F.lit(size).alias("size"))
        return similarity._in_blocks(members, most)

    assert dealt(20_000, 10_000).count() == 20_000
    assert dealt(160_000, 20_000).count() == 7 * 160_000  # once with each other block
    for size in (30, 100, 300):
        rows = dealt(size, 50).collect()
        buckets = {}
        for row in rows:
            buckets.setdefault(row["bucket"], []).append(row)
        met = [tuple(sorted((a["copy"], b["copy"]))) for own in buckets.values() for at, a in enumerate(own) for b in own[:at] if a["block"] != b["block"] or a["home"]]
        assert len(met) == len(set(met)) == size * (size - 1) // 2


def test_links_are_followed_in_few_jobs(spark):
    pick = random.Random(8)
    nodes = [pick.randrange(-(2**62), 2**62) for _ in range(900)]
    links = [*zip(nodes[:300], nodes[1:300]), *((nodes[300], node) for node in nodes[301:600]), *((node, node) for node in nodes[600:])]
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(6)
    spark.sparkContext.setJobGroup("links", "follow links")
    found = similarity.connected(table)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = {node: min(part) for part in (nodes[:300], nodes[300:600]) for node in part}
    assert {row["node"]: row["label"] for row in found.collect()} | {min(nodes[:300]): min(nodes[:300]), min(nodes[300:600]): min(nodes[300:600])} == expected
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("links")) <= 20


def test_one_of_each_class_stays(spark):
    table = documents(spark, ["a b c d e f", "a b c d e f", None, "", "g"])
    assert sorted(r["doc_id"] for r in similarity.keep_one(table).collect()) == [0, 2, 3, 4]
    assert similarity.keep_one(table).columns == table.columns
    assert similarity.keep_one(table.limit(0)).count() == 0


def test_one_of_a_class_stays_however_its_texts_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 2)
    monkeypatch.setattr(similarity, "SKETCH_BLOCK", 2)
    monkeypatch.setattr(similarity, "LARGE", 2)
    drift = words(400, 3)
    texts = [" ".join(drift[at * 5 : at * 5 + 150]) for at in range(40)]  # each only like its neighbours
    assert [r["doc_id"] for r in similarity.keep_one(documents(spark, texts)).collect()] == [0]


def test_shared_and_missing_ids_lose_no_text(spark):
    same, other = "a b c d e f", "u v w x y z"
    rows = [(1, same), (2, same), (2, other), (None, same), (None, "only one"), (None, "only one"), (3, "p q"), (3, "p q"), (4, None), (4, None)]
    left = similarity.keep_one(spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, copy string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(1, same, "x"), (2, other, "x"), (None, "only one", "x"), (3, "p q", "x"), (4, None, "x"), (4, None, "x")], key=str
    )


def test_shards_fit_and_only_full_ones_are_split(spark):
    texts = [*ODD, *("z" * random.Random(seed).randrange(300) for seed in range(400))]
    table, limit = documents(spark, texts), 3000
    rows = sharding.assign_shards(table, limit).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, members = {}, {}
    for row in rows:
        assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + row["n_bytes"]
        members[row["shard"]] = members.get(row["shard"], 0) + 1
    assert all(size <= limit or members[shard] == 1 for shard, size in sizes.items())
    assert all(sizes[row["shard"]] == row["shard_bytes"] for row in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert {r["shard"] for r in sharding.assign_shards(table.where("doc_id < 5"), limit).collect()} == {"all"}
    assert sharding.assign_shards(table.limit(0), limit).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    table = documents(spark, [*ODD[:8], *(" ".join(words(20, seed)) for seed in range(30))])
    sharding.write_shards(table, str(tmp_path / "shards"), 1000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.select(table.columns).collect(), key=lambda r: r["doc_id"]) == table.collect()


def test_rows_with_shared_ids_are_written_once_and_repeats_fit(spark, tmp_path):
    rows = [(at % 4, "z" * (at % 9)) for at in range(40)] + [(7, "r" * 50)] * 34 + [(None, None)] * 3
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    sharding.write_shards(table, str(tmp_path / "shards"), 500)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select("doc_id", "text").collect()), key=str) == sorted(rows, key=str)
    sizes = {}
    for row in back.collect():
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + len(row["text"] or "")
    assert max(sizes.values()) <= 500 and len(sizes) > 3
    assert sum(row["n_bytes"] for row in sharding.assign_shards(table, 500).collect()) == sum(sizes.values())


def test_a_grown_corpus_splits_only_full_shards(spark, tmp_path):
    texts = ["z" * random.Random(seed).randrange(300) for seed in range(400)]
    place = lambda name: {r["doc_id"]: r["shard"] for r in spark.read.parquet(str(tmp_path / name)).collect()}
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    sharding.write_shards(documents(spark, texts[:250]), str(tmp_path / "first"), 3000)
    sharding.write_shards(documents(spark, texts), str(tmp_path / "second"), 3000, str(tmp_path / "first"))
    before, after = place("first"), place("second")
    spark.conf.unset("spark.sql.sources.partitionColumnTypeInference.enabled")
    assert all(after[at].startswith(before[at]) for at in before)
    size = lambda shard: sum(len(texts[at]) for at in after if after[at].startswith(shard))
    assert all(size(before[at]) > 3000 for at in before if after[at] != before[at])
    assert any(after[at] != before[at] for at in before) and any(after[at] == before[at] for at in before)
