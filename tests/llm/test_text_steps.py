"""Results of the text operators against plain Python versions of them."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD, documents, words

from postmood.llm import contamination, packing, repeats, rules, text_arrays, token_files, tokens


def by_id(frame):
    return {row["doc_id"]: row.asDict() for row in frame.collect()}


def test_rules_measure_whole_texts(spark):
    repeated = " ".join(words(9, 1) + words(30, 2) + words(9, 1))
    texts = [*ODD, repeated, " ".join(words(50, 3)), "$$ ## " * 30]
    found = by_id(rules.ledger(documents(spark, texts)))
    assert len(found) == len(texts)
    for at, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        inside = {i + k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[at]
        assert row["n_words"] == len(own)
        assert row["word_chars"] == sum(map(len, own))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(inside)


def test_policies_and_ablations_read_only_the_bits(spark):
    texts = ["short", " ".join(words(50, 3)), "again " * 60, "$$ ## " * 4]
    found = rules.ledger(documents(spark, texts)).cache()
    assert [r["kept"] for r in found.orderBy("doc_id").select(rules.kept(1).alias("kept")).collect()] == [False, True, False, False]
    lost = {r["rule"]: (r["n_failed"], r["n_only"]) for r in rules.ablations(found, 1).collect()}
    assert lost == {"too_few_words": (2, 2), "repeated_windows": (1, 1)}
    assert rules.ablations(found.limit(0), 1).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    shared, near = words(60, 1), words(34, 2)
    texts = [
        *ODD,
        " ".join(words(10, 3) + shared + words(10, 4)),
        " \n".join(shared[5:45]) + "\t" + " ".join(words(20, 5)),
        " ".join(near + words(30, 6)),
        " ".join(near + words(30, 7)),
        " ".join(words(35, 8) + ["gap"] + words(35, 8)),
        " ".join(shared),
    ]
    found = by_id(repeats.remove_repeats(documents(spark, texts)))
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(own[i : i + 35]) for own in split for i in range(len(own) - 34))
    for at, own in enumerate(split):
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert found[at]["n_words"] == len(own)
        assert found[at]["n_removed"] == len(gone)
        assert found[at]["kept"].encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_random_repeats_match_counting_every_window(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("ab") for _ in range(pick.randrange(40))) for _ in range(60)]
    found = by_id(repeats.remove_repeats(documents(spark, texts), window=6))
    split = [t.split() for t in texts]
    seen = Counter(tuple(own[i : i + 6]) for own in split for i in range(len(own) - 5))
    for at, own in enumerate(split):
        gone = {i + k for i in range(len(own) - 5) if seen[tuple(own[i : i + 6])] > 1 for k in range(6)}
        assert found[at]["kept"] == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_hashes_go_to_the_range_that_owns_them():
    values = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 500, np.uint64))[:, None]
    for ranges in (1, 7, 1_000_000):
        parts = repeats._by_range(values, ranges)
        assert np.concatenate([part for _, part in parts]).tolist() == values.tolist()
        assert [at for at, part in parts for _ in part] == [int(x >> 32) * ranges >> 32 for x in values[:, 0].tolist()]
    assert repeats._by_range(values[:0], 7) == []


def test_equal_hashes_of_different_windows_remove_nothing():
    first, second, third = [np.array([x], np.uint64) for x in ([7, 1], [7, 2], [7, 2])]
    rows = lambda *parts: pa.table({"shard": list(range(len(parts))), "hashes": [x.tobytes() for x in parts]})
    assert repeats._confirm(2)(rows(first, second)).num_rows == 0
    assert repeats._confirm(2)(rows(first, second, third))["shard"].to_pylist() == [1, 2]


def test_only_what_the_automaton_finds_is_removed():
    import ahocorasick

    own = [x.encode() for x in words(20, 1)]
    automaton = ahocorasick.Automaton()
    windows = np.array([0, 3, 9])
    assert repeats._located(automaton, own, windows, 8).tolist() == []
    automaton.add_word(" %s " % b" ".join(own[9:11]).decode(), True)
    automaton.make_automaton()
    assert repeats._located(automaton, own, windows, 8).tolist() == [3, 9]


def test_anchors_are_the_phrases_with_the_smallest_hash():
    batch = pa.record_batch({"text": [" ".join(words(n, n)) for n in (50, 3, 34, 35, 80)]})
    windows = repeats.Windows(batch, 35)
    expected = {s + int(np.argmin(windows.phrases[s : s + 28])) for s in np.flatnonzero(windows.inside).tolist()}
    assert set(windows.anchor_places().tolist()) == expected


def test_contamination_marks_every_window_of_an_item(spark):
    pick = random.Random(3)
    long, short = words(30, 1), words(4, 2)
    items = [("b", " ".join(long)), ("a", " ".join(short)), ("a", " ".join(short)), (None, None), ("c", ""), ("d", "x y x y x y x y x y x y x y"), ("e", " ".join(long[:12]))]
    texts = [
        *ODD,
        "Z. " + ", ".join(long[3:14]).upper() + "! " + " ".join(words(9, 4)),
        " ".join(long[:9] + words(3, 5) + short),
        " ".join(long + long),
        *(" ".join(pick.choice("xy") for _ in range(60)) for _ in range(20)),
    ]
    found = by_id(contamination.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")))
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for at, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for name, item in items:
            item = cut(item)
            n = min(len(item), 10)
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(name)
        row = found[at]
        assert row["n_words"] == len(own)
        assert {i for x in row["spans"] for i in range(x["start"], x["end"])} == hit, text
        assert row["items"] == sorted(names)


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    texts = [" ".join(words(40, seed)) for seed in range(6)] + [None]
    items = spark.createDataFrame([(str(seed), " ".join(words(40, seed)[5:25])) for seed in range(5)], "item_id string, text string")
    once = by_id(contamination.find_passages(documents(spark, texts), items))
    assert [row["items"] for row in once.values()].count([]) == 2
    monkeypatch.setattr(contamination, "FILTER_BITS", 3)  # lets everything through
    assert by_id(contamination.find_passages(documents(spark, texts), items)) == once


def test_many_items_share_one_phrase(spark):
    texts = [" ".join(words(20, seed)) for seed in range(4)]
    copies = [(f"{at:03}", texts[0]) for at in range(300)] + [(None, texts[0])]
    opening = " ".join(words(12, 9))
    alike = [(f"o{at:03}", f"{opening} {' '.join(words(10, 50 + at))}") for at in range(200)]
    items = spark.createDataFrame([*copies, *alike, ("x", texts[1]), ("y", texts[2])], "item_id string, text string")
    found = by_id(contamination.find_passages(documents(spark, [*texts, f"{opening} more"]), items))
    assert [found[at]["items"] for at in range(5)] == [[x for x, _ in copies[:-1]], ["x"], ["y"], [], [x for x, _ in alike]]
    assert [tuple(x) for x in found[4]["spans"]] == [(0, 12)]
    assert [row["doc_id"] for row in contamination.drop_contaminated(documents(spark, texts), items).collect()] == [3]


def test_very_short_items_mark_documents_but_drop_none(spark):
    short, telling = words(4, 1), words(5, 2)
    texts = [" ".join(words(20, 3) + part + words(20, 4)) for part in (short[:1], short, telling, short + telling, [])]
    items = spark.createDataFrame([("a", short[0]), ("b", " ".join(short)), ("c", " ".join(telling))], "item_id string, text string")
    left = contamination.drop_contaminated(documents(spark, texts), items)
    assert sorted(row["doc_id"] for row in left.collect()) == [0, 1, 4]
    marked = by_id(contamination.find_passages(documents(spark, texts), items))
    assert [marked[at]["items"] for at in range(5)] == [["a"], ["a", "b"], ["c"], ["a", "b", "c"], []]


@pytest.fixture(scope="module")
def tokenizer():
    """A tiny byte-level tokenizer whose merges are written here by hand."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "l"), ("e", "t"), ("et", "a"), ("Ġ", "o"), ("Ġo", "n")]
    vocabulary = {x: i for i, x in enumerate([*letters, *("".join(m) for m in merges)])}
    made = Tokenizer(models.BPE(vocabulary, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return made.to_str()


def test_words_made_to_collide_get_different_hashes(tokenizer):
    """Texts of two letters in the Thue-Morse order and its opposite have equal
    polynomial hashes modulo 2^64, whatever the base."""
    from tokenizers import Tokenizer

    ones = np.array([at.bit_count() % 2 for at in range(2048)])
    pair = ["".join("ae"[x] for x in order) for order in (ones, 1 - ones)]
    starts = np.array([0, 2048])
    assert len(set(text_arrays.hash_spans(np.frombuffer("".join(pair).encode(), np.uint8), starts, starts + 2048).tolist())) == 2
    values = np.array([3, 5], np.uint64)[np.concatenate([ones, 1 - ones])]
    assert len(set(text_arrays.hash_runs(values, starts, starts + 2048).tolist())) == 2
    ids, counts = tokens.Encoder(tokenizer).encode(tokens.Texts(pa.array(pair)))
    plain = Tokenizer.from_str(tokenizer)
    assert [x.tolist() for x in np.split(ids, counts[:1])] == [plain.encode(x, add_special_tokens=False).ids for x in pair]


SPACED = ["a  b", " a b ", "x\n\ny \n z", "c\u0085 d", "don't 's 12 x-'s", "　 é ́ q", "a\x1c b \x1cc", "“q” … a — b"]


def test_encoding_by_words_equals_encoding_texts(tokenizer):
    from tokenizers import Tokenizer

    texts = [*ODD, *SPACED]
    plain = Tokenizer.from_str(tokenizer)
    made = tokens.Encoder(tokenizer)
    for _ in range(2):  # the second time from what is remembered
        ids, counts = made.encode(tokens.Texts(pa.array(texts)))
        own = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert own == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("flags", [{}, {"lstrip": True, "rstrip": True}, {"single_word": True}, {"normalized": True}])
def test_added_tokens_in_a_text_get_their_own_id(tokenizer, flags):
    from tokenizers import AddedToken, Tokenizer, normalizers

    plain = Tokenizer.from_str(tokenizer)
    plain.normalizer = normalizers.Lowercase()
    plain.add_special_tokens([AddedToken("<|end|>", **{"normalized": False} | flags), AddedToken("<|end|>>", normalized=False)])
    # Made-up texts that hold such marks, whole, in part and across two texts.
    texts = ["one<|end|>next", "a b <|end|> \n c d", None, "<|end|>", "<|END|> a", "a <|end", "|> b", "", "x<|end|>>y z", *SPACED]
    made = tokens.Encoder(plain.to_str())
    for _ in range(2):
        ids, counts = made.encode(tokens.Texts(pa.array(texts)))
        own = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert own == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert plain.token_to_id("<|end|>") in own[3]


def expected_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    return [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_token_files_return_what_was_written(spark, tokenizer, tmp_path):
    texts = [*ODD, *SPACED]
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(documents(spark, texts).repartition(3), folder, tokenizer, sequence=16)
    found, start = by_id(token_files.read_checksums(spark, folder)), 0
    for at, ids in enumerate(expected_ids(tokenizer, texts)):
        assert found[at]["start"] == start
        assert found[at]["n_tokens"] == len(ids)
        assert found[at]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    for path in (tmp_path / "tokens" / "ids").glob("*.arrow"):
        rows = pa.ipc.open_file(pa.memory_map(str(path))).read_all()
        assert {len(x) for x in rows["ids"].to_pylist()} == {16}
        assert all(all(mask) for mask in rows["mask"].to_pylist()[:-1])


def test_no_documents_give_no_token_files(spark, tokenizer, tmp_path):
    token_files.write_token_files(documents(spark, ["x"]).limit(0), f"{tmp_path}/none", tokenizer)
    assert token_files.read_checksums(spark, f"{tmp_path}/none").count() == 0


def test_packing_keeps_every_id_once(spark, tokenizer):
    pick = random.Random(1)
    texts = [*ODD, *("q" * pick.randrange(200) for _ in range(300))]
    pieces = packing.pack(documents(spark, texts).repartition(2), tokenizer, length=64).collect()
    sequences, whole = {}, {}
    for row in pieces:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["length"] == len(ids) and row["ids_crc32"] == zlib.crc32(row["ids"])
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], len(ids)))
        whole.setdefault(row["doc_id"], []).append((row["start"], ids, row["doc_tokens"]))
    for at, ids in enumerate(expected_ids(tokenizer, texts)):
        parts = sorted(whole[at])
        assert [x for _, part, _ in parts for x in part] == ids
        assert {total for *_, total in parts} == {len(ids)}
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 64
        padding += 64 - end
    assert padding <= 2 * 63


def test_packer_picks_the_level_with_the_least_squares():
    pick, packer = random.Random(2), packing.Packer(20, 10**9)
    for _ in range(500):
        size = pick.randrange(1, 20)
        level, counts = packer.best_level(size), packer.levels.copy()

        def cost(at):
            after = counts.copy()
            if at:
                after[at] -= 1
            if at + size < 20:
                after[at + size] += 1
            return int((after**2).sum())

        allowed = [at for at in range(21 - size) if not at or counts[at]]
        assert cost(level) == min(map(cost, allowed))
        packer.add(0, np.zeros(size, np.uint32))
