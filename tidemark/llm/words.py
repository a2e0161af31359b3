"""Words of a text, and sets of hashed word shingles, for use inside tasks."""

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs without space, tab, line feed, vertical tab, form feed or carriage return, A-Z
    lower-cased: the rules by which bytes are split and lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    values = values * _SPREAD
    values = (values ^ (values >> _HALF)) * _SPREAD
    return values ^ (values >> _HALF)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, one without words has none."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = one[:runs]
    for i in range(1, size):
        total = total * _FACTOR + one[i:i + runs]
    return np.unique(mixed(total))
