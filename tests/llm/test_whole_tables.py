"""The queries over whole tables: counts, digests and verdicts of each document."""

from hashlib import sha256

import pytest
from rows import ODD, documents, words

from postmood.llm import contamination, repeats, rules, sharding, similarity

SHARED = words(40, 1)
TEXTS = [*ODD, " ".join(SHARED + words(25, 2)), " ".join(SHARED)]
LONG, SHORT = len(ODD), len(ODD) + 1


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    items = [("b", " ".join(SHARED[:12])), ("a", " ".join(SHARED[3:13])), ("c", "not there"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(frame):
    found = {row["doc_id"]: row for row in frame.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def test_what_is_left_without_repeated_passages(spark, tables):
    found = by_id(repeats.run_remove_repeats(spark, tables))
    assert found[LONG][1:] == (65, 40, digest(" ".join(words(25, 2))))
    assert found[SHORT][1:] == (40, 40, digest(""))
    assert found[0][1:] == (0, 0, digest(""))


def test_evaluation_items_in_documents(spark, tables):
    found = by_id(contamination.run_benchmark_contamination(spark, tables))
    assert found[LONG][1:6] == (65, 13, 2, digest("a,b"), True)
    assert found[0][1:6] == (0, 0, 0, digest(""), False)


def test_verdicts_of_the_rules(spark, tables):
    found = by_id(rules.run_quality_rules(spark, tables))
    assert not found[LONG]["base_failed"] and found[LONG]["kept"]
    failed = {at for at, row in found.items() if row["base_failed"]}
    assert failed == set(range(len(ODD)))
    assert not any(found[at]["kept"] for at in failed)


def test_classes_and_shards_cover_every_document(spark, tables):
    found = by_id(similarity.run_similar(spark, tables))
    assert {at: row["class_id"] for at, row in found.items() if row["class_id"] != at} == {5: 4}
    assert {at for at, row in found.items() if row["n_links"]} == {4, 5}
    by_id(sharding.run_sharding(spark, tables))
