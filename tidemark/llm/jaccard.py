"""Links documents whose sets of word shingles are similar, and groups what is linked.

Candidates come from PartEnum signatures. Sets of a size band differ in at
most k elements if they are similar enough. The hash domain is cut into more
than k parts, so two such sets agree on at least one whole part, and the
content of each part is a signature. Signatures take more room than the texts, so
they travel once, as 64 bits with the set they belong to. Similar sets agree on several parts, so a set that
shares too few signatures is similar to none and left out. Of the sets that share a signature, each is
compared exactly with the one that meets most others. Those left apart are
compared where they also share one of their rarest elements. Equal sets count
as one, so a large group of copies costs no more than its size.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.components import components
from tidemark.llm.marks import likely
from tidemark.llm.staging import staged
from tidemark.llm.words import mixed, shingle_set

_PART = np.uint64(0xA24BAED4963EE407)
_HALF = np.uint64(32)
# Parts of the hash domain whose elements are counted for a first comparison, and the bits below a part's number.
COUNTS = 128
_COUNTED = np.uint64(57)
# Shingles for each slice of the signatures on average, the fewest slices (as bits), and the signatures that a task holds
# before it hands them on.
SLICE, LEAST_BITS, ROOM = 1 << 19, 6, 1 << 22
# The last bits of a set_id, which travel with each signature.
_SHORT = np.uint64((1 << 32) - 1)
_ONE = np.uint64(1)


class Band(NamedTuple):
    """Set sizes ``low`` to ``high``: similar sets differ in at most ``differ`` elements."""

    number: int
    low: int
    high: int
    differ: int
    parts: int


@lru_cache(maxsize=1 << 16)
def bands_of(size: int, percent: int) -> tuple[Band, ...]:
    """The bands where a set of this size is looked for: its own, and larger ones with similar sets.

    Bands where similar sets are equal are left out.
    """
    found = []
    low, number = 1, 0
    while 100 * size >= percent * low:
        high = low * 5 // 4
        differ = 2 * high * (100 - percent) // (100 + percent)
        if size <= high and differ:
            found.append(Band(number, low, high, differ, differ + 2 + differ // 12))
        low, number = high + 1, number + 1
    return tuple(found)


def _in_parts(elements: np.ndarray, band: Band) -> np.ndarray:
    """How many elements each part of the domain has."""
    part = ((elements >> _HALF) * np.uint64(band.parts)) >> _HALF
    return np.bincount(part.astype(np.int64), minlength=band.parts)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each part of the domain, in each band of the set's size; its last bit is that of the band's number.

    A part without elements is no evidence and gives none. Only a set with
    more empty parts than there are parts beyond ``differ`` could meet a
    similar one in nothing but empty parts, so it gives these as well.
    """
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(elements), dtype=np.uint64)))
    found = []
    for band in bands_of(len(elements), percent):
        # Elements are sorted, so those of a part stand together.
        counts = _in_parts(elements, band)
        ends = np.cumsum(counts)
        content = sums[ends] - sums[ends - counts]
        all_ = mixed(content + np.arange(band.parts, dtype=np.uint64) * _PART + np.uint64(band.number))
        all_ = all_ & ~_ONE | np.uint64(band.number & 1)
        empty = counts == 0
        found.append(all_ if empty.sum() >= band.parts - band.differ else all_[~empty])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def least_shared(elements: np.ndarray, percent: int) -> int:
    """The signatures of one band that this set has in common with any similar one, at least.

    Similar sets agree on all parts but ``differ``. Of these, only parts that are empty in both may give no signature.
    """
    return max(1, min((band.parts - band.differ - int(np.count_nonzero(_in_parts(elements, band) == 0))
                       for band in bands_of(len(elements), percent)), default=1))


def _identified(texts: DataFrame, size: int, percent: int = 100) -> DataFrame:
    """n_shingles, set_id (a hash of the set; null if empty) and least_shared of the texts ``t``."""
    def make(some: list) -> dict:
        found = [(len(e), set_id(e), least_shared(e, percent)) for e in (shingle_set(one, size) for one in some)]
        return dict(zip(("n_shingles", "set_id", "least"), map(list, zip(*found))))

    return map_texts(texts, "t", make, "n_shingles bigint, set_id bigint, least int")


def pack(pairs: np.ndarray) -> bytes:
    """Sorted pairs byte by byte, first bytes together: neighbours begin alike, so these compress well."""
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def _signed(texts: DataFrame, size: int, percent: int, slice_bits: int) -> DataFrame:
    """The signatures of the texts ``t``: slice (a signature's first bits) and pairs (its next 31 bits, its last one, and the set's last 32)."""
    def packed(found: list, ids: list) -> dict:
        every = np.concatenate(found)
        slices = (every >> np.uint64(64 - slice_bits)).astype(np.int64)
        kept = (every << np.uint64(slice_bits) >> _HALF) & ~_ONE | every & _ONE
        pairs = kept << _HALF | np.repeat(np.array(ids, np.uint64), [len(f) for f in found])
        order = np.argsort(slices, kind="stable")
        slices, pairs = slices[order], pairs[order]
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        return {"slice": slices[starts], "pairs": [pack(np.unique(some)) for some in np.split(pairs, starts[1:])]}

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        found, ids, held = [], [], 0
        for batch in batches:
            for text in batch.column("t"):
                elements = shingle_set(text.as_py(), size)
                signed = signatures(elements, percent)
                if len(signed):
                    found.append(signed)
                    ids.append(set_id(elements) & int(_SHORT))
                    held += len(signed)
                if held >= ROOM:
                    yield pa.RecordBatch.from_pydict(packed(found, ids))
                    found, ids, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_pydict(packed(found, ids))

    return texts.select("t").mapInArrow(run, "slice bigint, pairs binary")


def _shared_signatures(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(sig, set_id, least) for the signatures that different sets have in common; sig is negative where only the ids look alike."""
    import pandas as pd

    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    slice_bits = min(31, max(LEAST_BITS, (shingles // SLICE).bit_length()))

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        pairs = np.unique(np.concatenate([unpack(some) for some in group["pairs"]]))
        sig = (pairs >> _HALF).astype(np.int64)
        same = np.concatenate(([False], sig[1:] == sig[:-1], [False]))
        met = same[1:] | same[:-1]
        return pd.DataFrame({"sig": (int(group["slice"].iloc[0]) << 32) + sig[met], "short": (pairs[met] & _SHORT).astype(np.int64)})

    found = _signed(texts, size, percent, slice_bits).groupBy("slice").applyInPandas(shared, "sig bigint, short bigint")
    named = sets.where("set_id IS NOT NULL").select("set_id", "least", F.expr(f"set_id & {_SHORT}L").alias("short")).distinct()
    # Different sets that end in the same bits look like one above, so these bits count as one more signature of theirs.
    alike = named.groupBy("short").agg(F.count("*").alias("n")).where("n > 1").select((-1 - F.col("short")).alias("sig"), "short")
    return found.unionAll(alike).join(named, "short").select("sig", "set_id", "least")


def _enough(shared: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` (set_id among them) and number n of rows of the sets that share as many signatures as similar ones do."""
    # Sets whose ids look alike hide what they share with each other, so they always stay.
    return shared.groupBy(*columns).agg(
        F.count("*").alias("n"), F.max("least").alias("least"), F.min("sig").alias("lowest"),
        F.greatest(F.count_if(F.expr("sig & 1 = 0")), F.count_if(F.expr("sig & 1 = 1"))).alias("in_a_band"),
    ).where("in_a_band >= least OR lowest < 0").select(*columns, "n")


def set_id(elements: np.ndarray) -> int | None:
    if not len(elements):
        return None
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_shingles and component_id, the smallest key reachable by links.

    Two texts link when 100 * common shingles >= percent * all their distinct
    shingles. A null, empty or blank text has no shingle and links with
    nothing. A row with a null key has a null component_id and links with
    nothing. Rows that repeat a key count as one document.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be over 0 and at most 100: {percent}")
    texts = docs.select(docs[key].alias("k"), docs[text].alias("t"))
    sets = staged(_identified(texts, size, percent), "shingle-sets")
    linked = components(_links(texts, sets.where("k IS NOT NULL"), size, percent))
    rooted = sets.join(linked, sets.set_id == linked.node, "left").select(
        "k", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("k").alias("component"))
    return rooted.join(smallest, "root", "left").select(
        F.col("k").alias(key), "n_shingles",
        F.when(F.col("k").isNotNull(), F.coalesce("component", "k")).alias("component_id"))


def _links(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between set ids that connect every two similar sets, directly or through others."""
    shared = staged(_shared_signatures(texts.where("k IS NOT NULL"), sets, size, percent), "shared-signatures")
    degree = staged(_enough(shared, "set_id"), "sets-that-share")
    one_text = sets.join(degree, "set_id").groupBy("set_id").agg(F.min("k").alias("k"))
    one_text = staged(one_text, "compared-texts")
    compared = _elements(likely(texts, "k", one_text.select("k")).select("t"), size).dropDuplicates(["set_id"])
    compared = staged(compared.join(one_text.select("set_id"), "set_id", "left_semi"), "compared-sets")

    # The set that meets others most often is the likely original of its copies.
    shared = staged(shared.join(degree, "set_id"), "their-signatures")
    hub = shared.groupBy("sig").agg(F.max_by("set_id", F.struct("n", "set_id")).alias("hub"))
    others = staged(shared.join(hub, "sig").where("set_id <> hub").drop("n"), "sets-beside-hubs")
    tried = others.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
    tried = staged(tried.distinct(), "pairs-with-hubs")
    links = staged(_similar(tried, compared, percent), "links-with-hubs")

    # Of what the hubs left apart, only sets that share one of their rarest elements are compared.
    root = components(links)
    apart = others.join(root, others.set_id == root.node, "left").select(
        "sig", "set_id", "least", F.coalesce("root", "set_id").alias("root"))
    mixed_ = apart.groupBy("sig").agg(F.min("root").alias("l"), F.max("root").alias("h")).where("l < h")
    apart = _enough(apart.join(mixed_.select("sig"), "sig"), "set_id", "root").drop("n")
    rest = _share_rare(staged(apart, "unconnected"), compared, percent).join(tried, ["a", "b"], "left_anti")
    return links.unionAll(staged(_similar(rest, compared, percent), "other-links"))


def _share_rare(apart: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets with different roots that have one of their rarest elements in common.

    Two sets of n and m elements are only similar if at least percent / (100 + percent) * (n + m) are common. With all
    sets in the same order, one of these is then among the first n + 1 less that many of the one, and likewise of the
    other. Near copies that differ too much to be similar mostly have so many elements of their own that these come
    first, so a large group of them gives few pairs.
    """
    # The roots join the few elements that are left in the end, so that whole sets stay where they are.
    every = likely(compared, "set_id", apart).select("set_id", "n", F.explode("elements").alias("e"))
    times = every.groupBy("e").agg(F.count("*").alias("times")).where("times > 1")
    # Elements of one set only come first and meet nothing, so their number is all that counts.
    met = every.join(times, "e").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("times", "e"))).alias("met"))
    first = met.select("set_id", "n", (F.col("n") - F.size("met")).alias("own"), F.posexplode("met").alias("i", "m"))
    first = first.select("set_id", "n", F.col("m.e").alias("e"), (F.col("own") + F.col("i")).alias("at"))
    first = staged(first.where(f"100 * at <= (100 - {percent}) * n").join(apart, "set_id"), "rare-elements")
    side = lambda name: first.select("e", *[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "root", "n", "at")])
    enough = f"{percent} * (n_a + n_b)"
    pairs = side("a").join(side("b"), "e").where("set_id_a < set_id_b AND root_a <> root_b").where(
        f"{enough} <= {100 + percent} * (n_a - at_a) AND {enough} <= {100 + percent} * (n_b - at_b)")
    return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def _elements(texts: DataFrame, size: int) -> DataFrame:
    """set_id, elements, their number, and how many fall into each of equal parts of the hash domain, of the texts ``t``."""
    def make(some: list) -> dict:
        found = [shingle_set(one, size) for one in some]
        counts = [np.bincount((e >> _COUNTED).astype(np.int64), minlength=COUNTS).clip(max=255) for e in found]
        return {"set_id": [set_id(e) for e in found], "elements": [e.view(np.int64) for e in found], "n": [len(e) for e in found],
                "counts": [c.astype(np.uint8).tobytes() for c in counts]}

    return map_texts(texts, "t", make, "set_id bigint, elements array<bigint>, n bigint, counts binary")


def _differ_at_least(x: Column, y: Column) -> Column:
    """Elements in which two sets differ at least, by how many each has in every part of the domain."""
    import pandas as pd

    @F.pandas_udf("bigint")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, COUNTS).astype(np.int16) for side in (left, right))
        return pd.Series(np.abs(a - b).sum(axis=1, dtype=np.int64))

    return distance(x, y)


def _similar(pairs: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough: first by counts alone, then exactly."""
    side = lambda key, column, n: compared.select(F.col("set_id").alias(key), F.col(column).alias(f"{column}_{key}"), n)
    near = (pairs.join(side("a", "counts", F.col("n").alias("n_a")), "a")
            .join(side("b", "counts", F.col("n").alias("n_b")), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .where(_differ_at_least(F.col("counts_a"), F.col("counts_b")) * (100 + percent)
                   <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
    near = staged(near.select("a", "b"), "near-pairs")
    compared = likely(compared, "set_id", near.select(F.explode(F.array("a", "b"))))
    common = F.size(F.array_intersect("elements_a", "elements_b"))
    return (near.join(side("a", "elements", "n").withColumnRenamed("n", "n_a"), "a")
            .join(side("b", "elements", "n").withColumnRenamed("n", "n_b"), "b")
            .select("a", "b", common.alias("common"), (F.col("n_a") + F.col("n_b")).alias("both"))
            .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b"))
