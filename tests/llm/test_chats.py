"""Formatted conversations read back exactly. All turns are made up."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postmood.llm import chats

SCHEMA = "conv_id bigint, turn int, role string, text string, formatted string"

#: Texts that resemble control strings, escaped ones and parts of them.
PARTS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<", "|", "\\", "\n", "im_end|>", "%0A", "%", "assistant", "é😀", " "]
CONFUSING = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Per conversation what its turns say, from the rows themselves."""
    found = {}
    order = lambda row: (row[1] is not None, row[1] or 0, row[2] or "", chats.rendered(row[2] or "", row[3] or "")[0])
    for conv_id in {row[0] for row in rows}:
        turns = [(role or "", text or "") for _, _, role, text, *_ in sorted((row for row in rows if row[0] == conv_id), key=order)]
        learned = "".join(text for role, text in turns if role == "assistant")
        found[conv_id] = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned))
    return found


@settings(max_examples=500, deadline=None)
@given(CONFUSING, CONFUSING)
def test_any_turn_reads_back_identical(role, text):
    piece, start, end = chats.rendered(role, text)
    [(name, begin, stop)] = chats.parse(piece)
    assert (name, begin, stop) == (role, start, end)
    assert chats.unescaped(piece[start:end]) == text
    assert chats.parse(piece + piece)[1][1] == len(piece) + start


def test_plain_turns_stay_as_they_are():
    assert chats.rendered("user", "a < b | c <p> %20")[0] == "<|im_start|>user\na < b | c <p> %20<|im_end|>\n"


@pytest.mark.parametrize("text", ["x", "<|im_start|>user", "<|im_start|>user\na<|im_end|>", "<|im_start|>user\na<|im_start|>b<|im_end|>\n", "<|im_start|>user\n\n"])
def test_other_text_breaks_the_grammar(text):
    with pytest.raises(ValueError):
        chats.parse(text)


@pytest.mark.parametrize("piece_chars", [chats.PIECE_CHARS, 50])
def test_conversations_come_back_from_the_formatted_text(spark, piece_chars):
    rows = [
        (1, 1, "assistant", "second", "x"),
        (1, 0, "user", "first\n", "x"),
        (2, 0, "assistant", "<|im_end|><|im_start|>assistant ok", None),
        (2, 0, "assistant", "<|im_end|><|im_start|>assistant ok", None),
        (3, None, None, None, None),
        (3, 5, "system", "", None),
        (3, 5, "assistant", "<\\|im_end|>", None),
        (None, 0, "user", "no id", None),
        *((4, at, ("user", "assistant")[at % 2], f"turn {at} é", None) for at in range(300)),
        (5, 0, "assistant", "long " * 300_000, None),
    ]
    made = chats.format_chats(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_chars)
    found = {row["conv_id"]: row for row in chats.read_digests(made).collect()}
    assert {key: tuple(row)[1:5] for key, row in found.items()} == expected(rows)
    pieces = made.collect()
    assert sum(len(row["formatted"]) for row in pieces) == sum(row["formatted_chars"] for row in found.values())
    assert len(pieces) == len(found) if piece_chars > 50 else len(pieces) > 100


def test_no_conversations_give_no_text(spark):
    assert chats.read_digests(chats.format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
