"""Publishing, tuning and label checks on a made-up corpus."""

import random

import pytest

from postmood import schemas, storage
from postmood.operators import model as mdl
from postmood.plans import retraining
from postmood.sources import files

GOOD, BAD = "love great happy sunny smile nice".split(), "hate awful sad broken angry cry".split()


def corpus(spark, size, swapped=0):
    """Posts of clear words; the first ``swapped`` ones carry the wrong label."""
    pick = random.Random(4)
    rows = []
    for at in range(size):
        good = pick.random() < 0.5
        text = " ".join(pick.choices(GOOD if good else BAD, k=4) + pick.choices(["today", "again", "train"], k=2))
        rows.append((4 if good != (at < swapped) else 0, str(at), "d", "q", "u", text))
    rows += [(4, "x", "d", "q", "u", None), (None, "y", "d", "q", "u", "no label"), (2, "z", "d", "q", "u", "neutral words")]
    return spark.createDataFrame(rows, schemas.RAW_TRAINING)


def model_of(spark, texts):
    return mdl.fit(spark.createDataFrame([(text, label) for label, text in texts * 6], "cleaned_tweets string, cleaned_sentiment int"), max_iter=5)


def test_the_better_model_is_published(spark, tmp_path):
    raw, folder = corpus(spark, 300), str(tmp_path / "published")
    wrong = model_of(spark, [(0, "love great happy"), (1, "hate awful sad")])
    with pytest.raises(FileNotFoundError, match="no published"):
        retraining.published_model(spark, folder)
    found = {r.model: r for r in retraining.retrain_and_publish(spark, raw, wrong, 12, folder).collect()}
    assert found["retrained"].published and not found["saved"].published
    assert found["saved"].auc < 0.5 < 0.95 < found["retrained"].auc
    assert found["saved"].train_rows == 12 and found["saved"].holdout_rows == found["retrained"].holdout_rows > 15
    best = retraining.published_model(spark, folder)
    again = {r.model: r.published for r in retraining.retrain_and_publish(spark, raw, best, 1, folder).collect()}
    assert again == {"saved": True, "retrained": False}  # equally good: nothing to gain
    assert retraining.published_versions(spark, folder) == [1, 2]


def test_a_stopped_publication_leaves_the_last_model_in_use(spark, tmp_path):
    folder = str(tmp_path / "published")
    first, second = (model_of(spark, [(0, "sad"), (1, word)]) for word in ("happy", "glad"))
    retraining.publish(spark, first, folder)
    mdl.save(second, f"{folder}/v000002")  # stopped before its marker was written
    assert retraining.published_versions(spark, folder) == [1]
    assert retraining.published_model(spark, folder).uid == first.uid
    assert retraining.publish(spark, second, folder).endswith("v000002")
    assert retraining.published_model(spark, folder).uid == second.uid


def test_every_row_is_judged_by_models_that_never_saw_it(spark):
    found = retraining.tune_regularisation(spark, corpus(spark, 240), (0.0, 0.1)).collect()
    assert [(r.reg_param, r.rows) for r in found] == [(0.0, 240), (0.1, 240)]
    assert all(r.auc > 0.95 for r in found)
    assert [r.chosen for r in found].count(True) == 1
    alone = retraining.tune_regularisation(spark, corpus(spark, 240).filter("sentiment = 4"), (0.1, 0.0)).collect()
    assert [(r.auc, r.chosen) for r in alone] == [(None, False), (None, True)]


def test_swapped_labels_are_suspect_and_left_out(spark, tmp_path):
    folder = str(tmp_path / "clean")
    found = retraining.find_mislabelled(spark, corpus(spark, 400, swapped=40), folder).collect()
    suspects = {int(r.id) for r in found if r.suspect}
    assert len(found) == 400 and len(suspects & set(range(40))) >= 35 and len(suspects) < 240
    kept = files.read_csv_typed(spark, folder, schemas.CLEAN_TRAINING)
    assert {int(r.id) for r in kept.collect()} == set(range(400)) - suspects
    assert storage.is_complete(spark, folder)


def test_without_both_labels_nothing_is_suspect(spark, tmp_path):
    rows = retraining.find_mislabelled(spark, corpus(spark, 50).filter("sentiment = 0"), str(tmp_path / "clean")).collect()
    assert rows and all(r.p_positive is None and not r.suspect for r in rows)
