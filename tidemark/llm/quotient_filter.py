"""Counts equal fingerprints with counting quotient filters that tasks build and later steps merge.

A 64-bit fingerprint is a slice number, a quotient and a remainder. A filter
holds one slice: the quotients as a bitmap, the sorted remainders of each in
one run, and a count where a fingerprint came more than once. Nothing is
rounded away, so filters merge without loss, and a fingerprint that a task meets
a million times leaves the task as one remainder with its count.
"""

from collections.abc import Iterable, Iterator
from struct import Struct

import numpy as np
from pyspark.sql import DataFrame, functions as F

# Quotient bits, fingerprints, and fingerprints that came more than once.
_HEAD = Struct("<BIQ")
# Fingerprints of a slice on average, the fewest slices (as bits), and what a task holds before it hands filters on.
SLICE, LEAST_BITS, ROOM = 1 << 18, 6, 1 << 22


def _bits(at: np.ndarray, size: int) -> bytes:
    flags = np.zeros(size, bool)
    flags[at] = True
    return np.packbits(flags).tobytes()


def build(fingerprints: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A filter of distinct sorted fingerprints that agree in all but their last ``width`` bits."""
    n = len(fingerprints)
    quotient_bits = min(width, max(n - 1, 1).bit_length())
    rest = width - quotient_bits
    low = fingerprints & np.uint64((1 << width) - 1)
    quotients = (low >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(n, np.int64)
    remainders = low & np.uint64((1 << rest) - 1)
    ends = np.flatnonzero(np.diff(quotients, append=-1))
    often = np.flatnonzero(counts > 1)
    # Remainders take whole bytes, no more than they need.
    thin = remainders.astype("<u8").view(np.uint8).reshape(n, 8)[:, :-(-rest // 8)]
    return b"".join((_HEAD.pack(quotient_bits, n, len(often)), _bits(quotients, 1 << quotient_bits), _bits(ends, n),
                     thin.tobytes(), _bits(often, n), counts[often].astype("<u8").tobytes()))


def read(data: bytes, slice_: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter, and their counts."""
    quotient_bits, n, often = _HEAD.unpack_from(data)
    at, rest = _HEAD.size, width - quotient_bits

    def take(size: int) -> np.ndarray:
        nonlocal at
        at += size
        return np.frombuffer(data, np.uint8, size, at - size)

    flags = lambda size: np.flatnonzero(np.unpackbits(take(-(-size // 8)), count=size))
    used, ends = flags(1 << quotient_bits), flags(n)
    quotients = np.repeat(used, np.diff(ends, prepend=-1)).astype(np.uint64)
    thin = np.zeros((n, 8), np.uint8)
    thin[:, :-(-rest // 8)] = take(n * -(-rest // 8)).reshape(n, -1)
    counts = np.ones(n, np.int64)
    repeated = flags(n)
    counts[repeated] = take(8 * often).view("<u8")
    top = np.uint64(slice_ << width) if width < 64 else np.uint64(0)
    return top | quotients << np.uint64(rest) | thin.view("<u8")[:, 0], counts


def merge(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of fingerprints out of several; counts of equal ones add up."""
    fingerprints, counts = (np.concatenate(side) for side in zip(*parts))
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]) != 0)
    return fingerprints[first], np.add.reduceat(counts, first)


def repeated_fingerprints(rows: DataFrame, column: str) -> DataFrame:
    """(fingerprint, times) for every value of a bigint column that occurs more than once; nulls are left out.

    Each task sends one filter per slice, and each slice is merged on its own, so
    neither the driver nor a single task ever holds all fingerprints.
    """
    import pandas as pd

    rows = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("fingerprint"))
    slice_bits = max(LEAST_BITS, (rows.count() // SLICE).bit_length())
    width = 64 - slice_bits

    def filters(found: list[np.ndarray]) -> pd.DataFrame:
        fingerprints, counts = np.unique(np.concatenate(found), return_counts=True)
        slices = (fingerprints >> np.uint64(width)).astype(np.int64)
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        return pd.DataFrame({"slice": slices[starts], "filter": [
            build(f, c, width) for f, c in zip(np.split(fingerprints, starts[1:]), np.split(counts, starts[1:]))]})

    def build_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            found.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            held += len(batch)
            if held >= ROOM:
                yield filters(found)
                found, held = [], 0
        if held:
            yield filters(found)

    def merge_filters(group: pd.DataFrame) -> pd.DataFrame:
        slice_ = int(group["slice"].iloc[0])
        fingerprints, counts = merge(read(data, slice_, width) for data in group["filter"])
        return pd.DataFrame({"fingerprint": fingerprints.view(np.int64)[counts > 1], "times": counts[counts > 1]})

    return rows.mapInPandas(build_filters, "slice bigint, filter binary").groupBy("slice").applyInPandas(
        merge_filters, "fingerprint bigint, times bigint")
