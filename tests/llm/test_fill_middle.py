"""Rearranged documents against a plain Python version, and back again."""

import hashlib
import re

from pyspark.sql import functions as F
from rows import ODD, documents, words

from postmood.llm import fill_middle

#: Texts made up for the test: marks whole and in part, line ends, characters
#: outside the basic plane and regex characters.
MARKED = ["a<P>b", "<M>", "x <S", "<", "P>", "a<\nb>", "$1 \\ $", "\r\n  end\n", "😀 é 𝔘x", "<P" * 50]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_where_their_ids_say(spark):
    texts = [*ODD, *MARKED, *(" ".join(words(seed % 7, seed)) for seed in range(80)), *MARKED[2:], "7 x" * 700_000]
    made = fill_middle.fill_middle(documents(spark, texts))
    found = made.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert tuple(row[1:6]) == expected(row["doc_id"], text)
        assert row["back"] == (text or "")
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_rows_without_an_id_repeats_and_empty_tables(spark):
    table = documents(spark, ["one two three"] * 3).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.lit(7)))
    found = fill_middle.fill_middle(table).collect()
    assert len(found) == 3 and len({tuple(row) for row in found}) == 2
    assert fill_middle.fill_middle(table.limit(0)).count() == 0


def test_digests_of_every_document(spark, tmp_path):
    texts = [*ODD, *MARKED]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in fill_middle.run_fill_middle(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]]
        *counts, output = expected(row["doc_id"], text)
        assert [*row[1:5]] == counts
        assert (row["output_sha256"], row["restored_sha256"]) == (sha(output), sha(text or ""))
