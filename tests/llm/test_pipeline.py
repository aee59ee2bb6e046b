"""The whole pipeline on a few made-up documents."""

import corpus_pipeline as pipeline
import pytest
from rows import ODD, documents, words
from tokenizers import Tokenizer, models, pre_tokenizers


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    item = " ".join(words(20, 1))
    texts = [
        *ODD,
        *(" ".join(words(60, seed)) for seed in range(10, 60)),
        " ".join(words(60, 10)),
        " ".join(words(30, 2)) + " " + item,
        " ".join(words(30, 3)) + " password = madeupsecret1 end",
    ]
    table = documents(spark, texts)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(at, 1) for at in range(60)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, last = table, len(texts)
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns, name
    left = {row["doc_id"]: row for row in docs.collect()}
    clean = set(range(len(ODD), last - 3)) | {last - 1}
    assert clean <= set(left) and last - 2 not in left and last - 3 not in left
    assert left[last - 1]["text"].endswith(" [credential] end")
    assert left[last - 1]["n_chars"] == len(left[last - 1]["text"])
    assert left[last - 1]["score"] == "x" and left[last - 1]["kept"] == "y"


@pytest.mark.parametrize("labels", [[], [(at, 1) for at in range(20)]])
def test_documents_stay_without_labels_of_both_kinds(spark, tmp_path, monkeypatch, labels):
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({x: at for at, x in enumerate(letters)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = [" ".join(words(60, seed)) for seed in range(30)]
    documents(spark, [*texts, texts[0]]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in pieces} == set(range(30))
    assert sum(row["length"] for row in pieces) == sum(len(text) + 1 for text in texts)
