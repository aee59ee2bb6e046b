"""Token ids for whole batches of texts, each distinct word encoded once.

Byte-pair tokenizers cut a text at white space before they look for merges, so
a word's ids do not depend on its neighbours. A batch repeats most of its
words; encoding the distinct ones and copying their ids gives the same ids as
encoding every text, in a fraction of the time.

A tokenizer file can also add tokens, such as an end-of-text mark, that are
looked for before a text is cut. A text that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from postmood.llm.text_arrays import Texts, byte_table, hash_spans

#: Distinct words whose ids a task remembers between batches.
REMEMBERED = 2_000_000

#: Ids that a task remembers between batches; whole texts can have many each.
REMEMBERED_IDS = 8 * REMEMBERED

_ASCII_WORD = byte_table(bytes(range(33, 127)))
_LEADS = byte_table(bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5)))
_TRAILS = byte_table(bytes(range(0x80, 0xC0)))
_LETTERS = byte_table(bytes(range(65, 91)) + bytes(range(97, 123)))
_MARKS = byte_table(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer's JSON file. The folder defaults to the
    environment variable TOKENIZER_DIR. Tasks get the contents, not the path,
    so executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(contents: str) -> Encoder:
    """One encoder for each tokenizer in a worker process."""
    return Encoder(contents)


class Encoder:
    """Encodes batches of texts with a tokenizer that never merges across a
    single space between two words."""

    def __init__(self, contents: str):
        self.tokenizer = Tokenizer.from_str(contents)
        added = [x for x in self.tokenizer.get_added_tokens_decoder().values() if x.content]
        self.added = re.compile(b"|".join(re.escape(x.content.encode()) for x in added)) if added else None
        # Such tokens can show in a text's normal form that are not in the text.
        self.always_whole = self.tokenizer.normalizer is not None and any(x.normalized for x in added)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        cuts = self._without_added(texts, _cuts(texts))
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.append(cuts[1:], len(texts.data))
        hashes, first, word = np.unique(
            hash_spans(texts.data, cuts, ends), return_index=True, return_inverse=True
        )
        at, size = self._look_up(hashes, texts.data, cuts[first], ends[first])
        at, size = at[word], size[word]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(at - before, size) + np.arange(int(size.sum()))]
        counts = np.diff(np.append(before, len(ids))[np.searchsorted(cuts, texts.offsets)])
        return ids, counts

    def _without_added(self, texts: Texts, cuts: np.ndarray) -> np.ndarray:
        """The cuts, but only the first in each text that holds an added token."""
        if self.added is None:
            return cuts
        if self.always_whole:
            whole = np.ones(len(texts), bool)
        else:
            raw, bounds = texts.data.tobytes(), texts.offsets.tolist()
            whole = np.array([self.added.search(raw, a, b) is not None for a, b in zip(bounds, bounds[1:])], bool)
        if not whole.any():
            return cuts
        text = np.searchsorted(texts.offsets, cuts, "right") - 1
        return cuts[~whole[text] | (cuts == texts.offsets[text])]

    def _look_up(self, hashes, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct word lie in `self.ids`, and how many
        there are; words not seen before are encoded."""
        if len(self.hashes) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            at = len(self.ids) + np.cumsum(size) - size
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.at = np.insert(self.at, place[new], at)
            self.size = np.insert(self.size, place[new], size)
            place = np.searchsorted(self.hashes, hashes)
        return self.at[place], self.size[place]


def _cuts(texts: Texts) -> np.ndarray:
    """Where pieces begin that can be encoded alone: each text, each single
    space or line break between two characters that cannot be white space, and
    each mark (but an apostrophe) after a letter."""
    data, n = texts.data, len(texts.data)
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets[:-1]] = True
    gap = np.flatnonzero((data == 32) | (data == 10))
    gap = gap[(gap > 2) & (gap < n - 1)]
    left, right = data[gap - 1], data[gap + 1]
    # A character of two bytes from U+00C0 on, or of three or four bytes outside
    # the ranges that hold white space, is no white space.
    two = _TRAILS[left] & (data[gap - 2] >= 0xC3) & (data[gap - 2] < 0xE0)
    good = gap[(_ASCII_WORD[left] | two) & (_ASCII_WORD[right] | _LEADS[right])]
    cut[good] = True
    cut[good[data[good] == 10] + 1] = True
    cut[1:n] |= _LETTERS[data[:-1]] & _MARKS[data[1:]]
    return np.flatnonzero(cut[:n])
