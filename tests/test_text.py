"""Cleaner steps on hand-made text (all inputs below are made up for the test)."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmood.functions import text as tx

CLEANER_CASES = [
    ["@sam_1 I can't wait!", "can not wait"],
    ["Fish &amp; chips &lt;3", "fish chips"],
    ["see https://t.co/Ab1 now", "see now"],
    ["go to www.example.com today", "go to today"],
    ["awww that is cute", "is cute"],
    ["HTTP://EXAMPLE.COM/x", "http example com"],
    ["link http://a.b/c\nnext word", "link word"],
    ["mail bob@example.com", "mail bob com"],
    ["I WON'T, she Doesn't", "will not she does not"],
    ["don’t stop", "don stop"],
    ["ain't needn't it's", "ain needn it"],
    ["don&#39;t go", "do not go"],
    ["café naïve", "caf na ve"],
    ["#Health2018 is gr8", "health is gr"],
    ["<b>so</b><i>good</i>", "sogood"],
    ["\ufeffok\ufffdgo", "ok go"],
    ["&amp;lt;b&amp;gt;", "lt gt"],
    ["&lt;em&gt;hi", "em hi"],
    ["édon't", "do not"],
    ["RT @a: a b c 123", "rt"],
    ["@only :) 42", ""],
    ["WWW.x1 foo", "www foo"],
    ["www foo", ""],
    ["<script>var x = 'evil';</script>kept <!-- hidden --> text", "kept text"],
    ["İSTANBUL is nice", "istanbul is nice"],
    ["", ""],
    [None, None],
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s")).alias("o")).collect()]


def test_cleaner_golden_cases(spark):
    got = _apply(spark, tx.clean_text, [c[0] for c in CLEANER_CASES])
    assert got == [c[1] for c in CLEANER_CASES]


@pytest.mark.parametrize(
    "fn,cases",
    [
        (tx.strip_markup, [("<b>so</b><i>good</i>", "sogood"), ("a < b <3", "a < b <3"), ("x <b no end", "x <b no end"),
                           ("<STYLE>p{}</STYLE>ok", "ok"), ("<!-- c -->t", "t")]),
        (tx.decode_entities, [("&amp;lt;", "&lt;"), ("&#65;&#x42;&#X43;", "ABC"), ("&#0;&#xD800;&#1114112;", "&#0;&#xD800;&#1114112;"),
                              ("&amp &bogus; &fjlig;", "&amp &bogus; fj"), ("&#x1F600;", "\U0001F600"), ("no refs", "no refs")]),
        (tx.repair_encoding, [("\ufeffa\ufeff\ufffd", "a\ufeff?")]),
        (tx.strip_mentions_and_urls, [("mail bob@example.com", "mail bob.com"), ("HTTP://X y", "HTTP://X y"),
                                      ("a https://x\ty z", "a  z")]),
        (tx.strip_www, [("awww that is", "a is"), ("go to www.example.com today", "go to  today"), ("www\nx y", "www\nx y")]),
        (tx.fold_case, [("İIΣ", "iiσ"), ("ABC", "abc")]),
        (lambda c: tx.expand_negations(tx.fold_case(c)), [("édon't", "édo not"), ("don’t", "don’t"),
                                                           ("WON'T can't mustn't", "will not can not must not")]),
        (tx.letters_only, [("a\U0001F600b", "a b"), ("é", "e ")]),
        (tx.drop_short_words, [(" a  bb\tccc\n d ", "bb ccc"), ("\U0001F600 x", "")]),
    ],
)
def test_steps(spark, fn, cases):
    assert _apply(spark, fn, [c[0] for c in cases]) == [c[1] for c in cases]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=8))
def test_cleaned_text_shape(spark, texts):
    for out in _apply(spark, tx.clean_text, texts):
        assert out == "" or all(len(w) >= 2 and w.isascii() and w.isalpha() and w.islower() for w in out.split(" "))
        assert "  " not in out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=6))
def test_drop_short_words_is_idempotent(spark, texts):
    once = _apply(spark, tx.drop_short_words, texts)
    assert _apply(spark, tx.drop_short_words, once) == once


def test_letters_only_keeps_length(spark):
    texts = ["a\U0001F600b", "x́y", ""]
    out = _apply(spark, tx.letters_only, texts)
    assert [len(o) for o in out] == [len(t) for t in texts]


def test_keyword_whole_word(spark):
    texts = ["#Health", "HEALTH", "health-care", "(health)", "healthy", "unhealthy", "healthcare", "#Health2018", None]
    got = _apply(spark, lambda c: tx.mentions_keyword(c, "health"), texts)
    assert got == [True, True, True, True, False, False, False, False, False]


def test_cases_are_json_safe():
    json.dumps(CLEANER_CASES)
