"""Packs documents into training sequences under several limits at once.

Each sequence has room for tokens, for segments and for tokens that bear loss.
The piece placed next is the one whose needs point most in the direction of
the room that is left (the largest dot product), so scarce room goes to those
that need it least. When nothing fits whole, the longest document is cut to
fill the rest. Every task packs the documents that it reads, so no text moves
between machines, and a repeated task gives the same sequences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.tokens import END_ID, tokenizer

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, sequence_tokens bigint")
# Documents considered at a time; what is left of them moves on to the next ones.
WINDOW = 2048


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Packer:
    """Open documents of one task, and the sequences made of them.

    A sequence is a list of (document, start, length). ``free[i]`` is how many
    leading tokens of document i, such as a prompt, bear no loss.
    """

    def __init__(self, limits: Limits):
        if min(limits) < 1:
            raise ValueError(f"every limit must be at least 1: {limits}")
        self.limits, self.keys = limits, []
        self.start = self.end = self.free = np.empty(0, np.int64)

    def add(self, keys: list, lengths: list[int], free: list[int]) -> None:
        self.keys = self.keys + keys
        self.start = np.append(self.start, np.zeros(len(keys), np.int64))
        self.end = np.append(self.end, np.array(lengths, np.int64))
        self.free = np.append(self.free, np.array(free, np.int64))

    def sequences(self, last: bool) -> Iterator[list[tuple]]:
        """Full sequences while enough is open to fill one, and with ``last`` the rest."""
        while (left := int((self.end - self.start).sum())) and (last or left >= self.limits.tokens):
            yield self._one()
        open_ = np.flatnonzero(self.end > self.start)
        self.keys = [self.keys[i] for i in open_]
        self.start, self.end, self.free = self.start[open_], self.end[open_], self.free[open_]

    def _one(self) -> list[tuple]:
        full, placed = self.limits, []
        tokens, segments, loss_tokens = full
        need = self.end - self.start
        loss = self.end - np.maximum(self.start, self.free).clip(max=self.end)
        while tokens and segments:
            fits = (need > 0) & (need <= tokens) & (loss <= loss_tokens)
            too_long = not placed and need.max() >= full.tokens
            if fits.any() and not too_long:
                # Every piece needs one segment, so that dimension ranks none above another.
                towards = need * (tokens / full.tokens**2) + loss * (loss_tokens / full.loss_tokens**2)
                i = int(np.where(fits, towards, -1.0).argmax())
                length = int(need[i])
            else:
                # A cut takes the tokens that bear no loss, then as many others as have room.
                cut = np.minimum(np.minimum(need, tokens), need - loss + loss_tokens)
                i = int(np.where(cut > 0, need, -1).argmax())
                length = int(cut[i])
                if length <= 0:
                    break
            placed.append((self.keys[i], int(self.start[i]), length))
            self.start[i] += length
            need[i] -= length
            left = int(min(loss[i], need[i]))
            tokens, segments, loss_tokens = tokens - length, segments - 1, loss_tokens - int(loss[i]) + left
            loss[i] = left
        return placed


def without_padding(sequence: list[tuple], full: int) -> Iterator[list[tuple]]:
    """A sequence cut where its length is a power of two, as only such lengths and full ones need no padding."""
    total = sum(length for _, _, length in sequence)
    if total == full:
        yield sequence
        return
    rest = list(reversed(sequence))
    while total:
        room = size = 1 << total.bit_length() - 1
        part = []
        while room:
            key, start, length = rest.pop()
            if length > room:
                rest.append((key, start + room, length - room))
                length = room
            part.append((key, start, length))
            room -= length
        yield part
        total -= size


def pack(docs: DataFrame, path: str, limits: Limits = Limits(), text: str = "text", prompt: str | None = None,
         key: str = "doc_id") -> DataFrame:
    """Pieces of all documents with the sequence and offset where each lies.

    A document is the ids of ``prompt`` (these bear no loss), then of ``text``,
    then the end token. Null texts count as empty, so each row gives at least
    its end token; repeated rows are packed each on their own; a null key stays
    null. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    # pandas turns whole numbers beside a null into floats, so keys travel as text.
    texts = docs.select(docs[key].cast("string").alias("k"), docs[text].alias("t"),
                        *([docs[prompt].alias("p")] if prompt else []))
    end = np.array([END_ID], "<u4").tobytes()

    def packed(batches):
        import pandas as pd
        from pyspark import TaskContext

        encode, packer = tokenizer(path).ids, Packer(limits)
        held: dict[int, tuple] = {}  # number in this task: key, ids
        number, sequence = 0, TaskContext.get().partitionId() << 36

        def out(last):
            nonlocal sequence
            rows = []
            for whole in packer.sequences(last):
                for part in without_padding(whole, limits.tokens):
                    offset, total = 0, sum(length for _, _, length in part)
                    for n, start, length in part:
                        k, ids = held[n]
                        rows.append((k, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence,
                                     offset, total))
                        offset += length
                    sequence += 1
                if len(rows) >= WINDOW:
                    yield rows
                    rows = []
            yield rows
            for n in held.keys() - set(packer.keys):
                del held[n]

        def frames(last=False):
            for rows in out(last):
                if rows:
                    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
                    frame["doc_id"] = pd.array([row[0] for row in rows], "Int64")
                    yield frame

        for batch in batches:
            for at in range(0, len(batch), WINDOW):
                some = batch.iloc[at:at + WINDOW]
                keys = [None if k is None else int(k) for k in some["k"]]
                before = list(encode(some["p"])) if prompt else [b""] * len(some)
                ids = [p + t + end for p, t in zip(before, encode(some["t"]))]
                numbers = list(range(number, number + len(some)))
                number += len(some)
                held.update(zip(numbers, zip(keys, ids)))
                packer.add(numbers, [len(i) // 4 for i in ids], [len(p) // 4 for p in before])
                yield from frames()
        yield from frames(last=True)

    return texts.mapInPandas(packed, PIECES)
