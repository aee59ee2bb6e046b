"""Sources and sinks: lossless CSV round trips and the JSON archive reader.
The awkward values below are made up for the test."""

import datetime as dt
import os
import random
import tempfile

from postmood import schemas
from postmood.sources import files

AWKWARD = ["line\nbreak", "crlf\r\nend", "", None, "  padded  ", 'quote " and, comma', "back\\slash\ttab"]


def test_csv_round_trip_is_lossless(spark):
    rows = [tuple([v] * 8) for v in AWKWARD] * 2
    df = spark.createDataFrame(rows, schemas.RAW_POST)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    files.write_csv(df, out)
    back = files.read_csv_typed(spark, out, schemas.RAW_POST)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_headerless_csv_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "corpus.csv"), "w") as f:
        f.write('"4","1","Fri Apr 28 12:17:35 PDT 2017","NO_QUERY","bob","hello\nthere"\n')
        f.write('"x","2","Fri","NO_QUERY","amy",\\N\n')
    got = files.read_csv_headerless(spark, folder, schemas.RAW_TRAINING).collect()
    assert [tuple(r) for r in got] == [
        (4, "1", "Fri Apr 28 12:17:35 PDT 2017", "NO_QUERY", "bob", "hello\nthere"),
        (None, "2", "Fri", "NO_QUERY", "amy", None),
    ]


def test_tasks_share_a_file_with_line_breaks_in_fields(spark):
    """Against Spark's reader, which takes each file whole. The texts are made up."""
    pick, folder = random.Random(5), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bits = ["a", "é", " ", ",", "\n", '""', '"",""', "\n\n", '"",\n', "\\N", "word " * 9]
    with open(os.path.join(folder, "corpus.csv"), "w") as f:
        for at in range(600):
            text = "".join(pick.choice(bits) for _ in range(pick.randrange(12)))
            f.write(f'"{at % 5}",{at},"Fri",5" wide,amy,"{text}"\n' if at % 3 else f'4,{at},,\\N,"","{text * (40 if at % 99 == 0 else 1)}"\n')
            f.write("\n" if at % 50 == 0 else "")
    whole = spark.read.options(**files.CSV_READ).schema(schemas.RAW_TRAINING).csv(folder).collect()
    assert len(whole) == 600
    for size in ("400b", "2000b", "9000b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        try:
            found = files.read_csv_headerless(spark, folder, schemas.RAW_TRAINING)
            assert found.rdd.getNumPartitions() > 5
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert sorted(found.collect(), key=repr) == sorted(whole, key=repr)


def test_json_archive_sets_bad_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write('{"id": 1, "created_at": "2018-03-14 10:00:00.000000", "captured_at": "2018-03-14 11:00:00.123456",'
                ' "text": "hi", "source": null, "lang": "en", "lat": null, "lon": null,'
                ' "user": {"id": 5, "name": "N", "screen_name": "n", "location": null}}\n')
        f.write("{not json\n")
    posts, rejected = files.read_post_archive(spark, folder)
    got = posts.collect()
    assert len(got) == 1 and got[0].id == 1 and got[0].user.id == 5
    assert got[0].captured_at == dt.datetime(2018, 3, 14, 11, 0, 0, 123456)
    assert [r.line for r in rejected.collect()] == ["{not json"]


def test_split_corpus_holds_the_same_rows_in_many_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "corpus.csv"), "w") as f:
        for at in range(40):
            f.write(f'"{"x" if at == 7 else 4}","{at}","Fri","NO_QUERY"," amy ","line {at}\n""quoted"", \\N"\n')
        f.write('"4","40","Fri","NO_QUERY","",\\N\n')
    files.split_csv_headerless(spark, folder, folder + "/split", len(schemas.RAW_TRAINING.fields), 5)
    assert len([x for x in os.listdir(folder + "/split") if x.endswith(".csv")]) == 5
    whole, split = (files.read_csv_headerless(spark, x, schemas.RAW_TRAINING) for x in (folder + "/corpus.csv", folder + "/split"))
    assert split.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_inferred_types_follow_the_values(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("id,code,share,created_at,tweet,empty\n")
        f.write('9000000000,007,0.5,2018-03-14 10:00:00,"two\nlines",\\N\n')
        f.write("2,12,3,2018-03-15 10:00:00,007x,\\N\n")
    got = files.read_csv_inferred(spark, folder)
    assert dict(got.dtypes) == {"id": "bigint", "code": "int", "share": "double", "created_at": "timestamp", "tweet": "string", "empty": "string"}
    assert sorted((r.id, r.code, r.share, r.tweet, r.empty) for r in got.collect()) == [(2, 12, 3.0, "007x", None), (9000000000, 7, 0.5, "two\nlines", None)]
