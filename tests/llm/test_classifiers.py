"""Held-out accuracy of the two classifiers on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD, WORDS, documents

from postmood.llm import labelled, quality, toxicity
from postmood.llm.text_arrays import Texts


def text(pick, bad):
    own = [pick.choice(WORDS) + pick.choice(WORDS) for _ in range(pick.randrange(30, 90))]
    return own if not bad else bad(pick, own)


def insulted(pick, own):
    """Made-up insults from one stem, each spelt in its own way."""
    for _ in range(3):
        own.insert(pick.randrange(len(own)), "grumblesnout" + pick.choice("abcdefgh") * pick.randrange(1, 4))
    return own


def broken(pick, own):
    return [word.upper() + "!!" for word in own]


@pytest.mark.parametrize("module, bad, label", [(toxicity, insulted, 1), (quality, broken, 0)])
def test_unseen_texts_are_told_apart(spark, tmp_path, module, bad, label):
    pick = random.Random(4)
    marks = [pick.random() < 0.4 for _ in range(500)]
    texts = [" ".join(text(pick, bad if x else None)) for x in marks]
    documents(spark, texts + ODD).write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(at, label if x else 1 - label, label if x else 1 - label) for at, x in enumerate(marks)] + [(None, 1, 1), (3, None, None), (10**9, 1, 0)]
    spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    run = module.run_toxicity if module is toxicity else module.run_quality
    found = run(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) + len(ODD)
    assert all(0 <= row["score"] <= 1 for row in found)
    unseen = [row for row in found if row["held_out"] and row["doc_id"] < len(texts)]
    right = [row["predicted"] == (label if marks[row["doc_id"]] else 1 - label) for row in unseen]
    assert len(unseen) > 50 and np.mean(right) > 0.95


@pytest.mark.parametrize("module", [toxicity, quality])
def test_labels_of_one_kind_give_a_constant_score(module):
    model = module.train(pa.array(["a b c", "d e f", ""]), np.array([0, 0, 0]), 0.0)
    assert (model.scores(Texts(pa.array(["a", None]))) < 0.01).all()
    empty = module.train(pa.array([], pa.string()), np.zeros(0, np.int64), 0.0)
    assert len(empty.scores(Texts(pa.array([], pa.string())))) == 0


def test_accepted_rows_keep_their_columns(spark):
    table = documents(spark, ["yes", "no", None])
    kept = labelled.accepted(table, lambda texts: np.diff(texts.offsets) == 3)
    assert kept.collect() == table.where("text = 'yes'").collect()
