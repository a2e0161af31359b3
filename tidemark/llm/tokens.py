"""Token ids and token counts by a tokenizer that never joins text across white space.

Such a tokenizer gives a text the ids of its white-space separated parts, one
after the other. It also ends a token where letters end, and ignores case. So texts
are cut there, column by column, and each distinct part is encoded once.
"""

import os
from collections.abc import Iterable, Iterator
from struct import pack
from typing import NamedTuple

import numpy as np

END_ID = 1
# Characters worked on together, which bounds what one step holds in memory.
_STEP_CHARS = 1 << 21
# Distinct parts a worker process learns before it forgets those that it has not met since the last time.
_ROOM = 150_000
# Letters that stay one letter when normalized and lower-cased, and marks that always begin a token after them.
_LETTER, _MARK = "A-Za-zÀ-ÖØ-öø-įı-ſ", ".,!?;:#$%&*"
# The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, then from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}

_open: dict[str, "PartTokenizer"] = {}


class Parts(NamedTuple):
    """Texts as parts: the distinct ``words``, the number of each part in them, and where each text's parts end."""

    words: list[str]
    numbers: np.ndarray
    ends: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text the sum of a value of each word."""
        total = np.concatenate(([0], np.cumsum(values[self.numbers])))
        return np.diff(total[self.ends], prepend=0)


def split(texts: Iterable[str | None]) -> Iterator[Parts]:
    """The parts of all texts, some texts at a time; a null text counts as an empty one."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for group in _groups(texts):
        column = pc.replace_substring(pa.array(group, pa.large_string()), "\n", " ")
        column = pc.replace_substring_regex(column, f"([{_LETTER}])([{_MARK}])", r"\1 \2")
        lists = pc.split_pattern(column, " ")
        coded = lists.flatten().dictionary_encode()
        yield Parts(coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()))


class PartTokenizer:
    """Encodes texts part by part; ``ids`` are little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each part."""
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if new:
            self._learn(new)
            found = list(map(self.known.__getitem__, words))
            if len(self.known) > _ROOM:
                self.earlier, self.known = self.known, {"": b""}
        return found

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if word in self.earlier:
                self.known[word] = self.earlier[word]
            elif _is_plain(word):
                # Plain words need no normalizing, so the model takes their bytes as they are.
                lower = word.lower()
                ids = self.known.get(lower)
                if ids is None:
                    tokens = self.model.tokenize(lower if lower.isascii() else _byte_characters(lower))
                    ids = self.known[lower] = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
                self.known[word] = ids
            else:
                others.append(word)
        for word, got in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = pack(f"<{len(got)}I", *got.ids)

    def lengths(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self.encode(words)), np.int64, len(words)) // 4

    def counts(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of ids of every text, in order."""
        return np.concatenate([np.empty(0, np.int64), *(parts.sums(self.lengths(parts.words)) for parts in split(texts))])

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text, in order."""
        for parts in split(texts):
            encoded = self.encode(parts.words)
            ids, sizes = np.frombuffer(b"".join(encoded), "<u4"), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            starts, sizes = (np.cumsum(sizes) - sizes)[parts.numbers], sizes[parts.numbers]
            ends = np.cumsum(sizes)
            # Each id's place in ``ids``: that of its word, plus its own place in the word.
            joined = ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
            ends = np.concatenate(([0], ends))[parts.ends].tolist()
            for start, end in zip([0, *ends], ends):
                yield joined[start:end].tobytes()


def _is_plain(word: str) -> bool:
    """Whether a word has only letters of the scripts that _LETTER covers."""
    return word.isalpha() and (word.isascii() or (max(word) <= "ſ" and "İ" not in word and "ª" not in word and "º" not in word))


def _byte_characters(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTES)


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= _STEP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def tokenizer(path: str) -> PartTokenizer:
    """The tokenizer file at ``path``, opened once per worker process."""
    if path not in _open:
        _open[path] = PartTokenizer(path)
    return _open[path]
