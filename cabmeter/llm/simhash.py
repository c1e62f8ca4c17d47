"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.rows import column, stored, with_fields

SEED = 42
BITS = 64


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``words`` words, as a signed long.

    Words are separated by ASCII white space and A-Z are lower-cased.  A shorter
    text is one run; a NULL or wordless one has the fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    count = len(tokens) - words + 1
    if count < 2:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths + 1) - 1
        spans = zip((ends - lengths)[:count].tolist(), ends[words - 1:].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = np.add.reduce(bits, axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(major, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int) -> Column:
    @F.arrow_udf("long")
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), words) for t in batch], pa.int64())

    return prints(text)


def candidate_keys(prints: str, radius: int, bands: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The 64 bits are cut into ``bands``; ``radius`` flipped bits leave at least
    ``bands - radius`` of them equal, so each choice of that many bands is a key.
    """
    if not radius < bands:
        raise ValueError("more bands than differing bits are needed")
    cuts = [BITS * i // bands for i in range(bands + 1)]
    keys = []
    for choice in combinations(range(bands), bands - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in choice)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(len(keys)), F.col(prints).bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def near_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group lying within ``radius`` bits of each other.

    Rows are sorted by group.  Bit b of every row forms plane b; a plane
    compared with itself moved by d rows tells where the rows i and i + d
    differ.  A carry-save counter adds the planes for all rows at once; it starts
    so that it overflows just when a distance exceeds the radius, and a
    comparison ends as soon as every row has overflowed.  Rows already connected
    are left out, so a dense group costs little more than its size.
    """
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in range(BITS)]
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    root = np.arange(n)
    left, right = [], []
    for d in range(1, n):
        same = groups[d:] == groups[:-d]
        if not same.any():
            break
        alive = int.from_bytes(np.packbits(same & (root[d:] != root[:-d]), bitorder="little").tobytes(), "little")
        counter = [alive if start >> k & 1 else 0 for k in range(width)]
        for plane in planes:
            if not alive:
                break
            carry = (plane ^ plane >> d) & alive
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            alive &= ~carry
        if alive:
            packed = np.frombuffer(alive.to_bytes((n + 7) // 8, "little"), np.uint8)
            for i in np.flatnonzero(np.unpackbits(packed, bitorder="little")).tolist():
                a, b = root[i], root[i + d]
                if a != b:
                    low, high = np.searchsorted(groups, groups[i]), np.searchsorted(groups, groups[i], "right")
                    own = root[low:high]
                    own[own == max(a, b)] = min(a, b)
                    left.append(i)
                    right.append(i + d)
    return prints[left], prints[right]


def _linker(radius: int, block: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def compare(end: int) -> Iterator[pa.RecordBatch]:
            at = 0
            while at < end:
                to = min(end, int(np.searchsorted(groups, groups[min(at + block, end) - 1], "right")))
                a, b = near_links(groups[at:to], prints[at:to], radius)
                if len(a):
                    yield pa.record_batch([pa.array(a), pa.array(b)], schema=schema)
                at = to

        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(groups):
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                yield from compare(whole)
                groups, prints = groups[whole:], prints[whole:]
        yield from compare(len(groups))

    return link


def similar_fingerprints(prints: DataFrame, radius: int, bands: int = 6, tile: int = 20_000,
                         block: int = 8192) -> DataFrame:
    """Links (a, b) connecting distinct fingerprints (column ``print``) at most ``radius`` bits apart.

    Every chain of near fingerprints in the input is a chain of returned links.
    Fingerprints meet by shared bands.  A key with more than ``tile`` of them is
    cut into tiles, and each pair of tiles is compared on its own, so no task
    holds an unbounded group and no pair is missed.  More ``bands`` make smaller
    groups and more keys: 6 suit up to some ten million distinct fingerprints,
    7 some billions.
    """
    keyed = prints.select("print", F.explode(candidate_keys("print", radius, bands)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    keyed = keyed.join(sizes, "key").withColumn("tiles", F.ceil(F.col("count") / tile).cast("int"))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    placed = keyed.select("print", F.explode(F.when(F.col("tiles") == 1, F.array("key")).otherwise(pairs)).alias("g"))
    return (placed.select("g", "print").repartition("g").sortWithinPartitions("g", "print")
            .mapInArrow(_linker(radius, block), "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, radius: int = 4,
                    bands: int = 6) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to the columns of ``docs`` but ``text``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``key`` reachable over links, the own one
    included.  Equal fingerprints are reduced to one before the search, so any
    number of copies costs one row.  NULL and wordless texts have the
    fingerprint 0 and are linked like others.  Rows with a NULL key get the
    component of their group (NULL where no row of it has a key); repeated rows
    stay repeated.
    """
    kept = [c for c in docs.columns if c != text or c == key]
    made = F.struct(fingerprint_column(column(text), words).alias("print"))
    marked = stored(with_fields(docs, made, ["print"], kept), "simhash")
    classes = marked.groupBy("print").agg(F.min(column(key)).alias("least"))
    linked = connected_components(similar_fingerprints(classes.select("print"), radius, bands))
    members = classes.join(linked, classes["print"] == linked["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = members.join(least, "component").select("print", "component_id")
    kept = [c for c in kept if c not in ("print", "fingerprint", "component_id")]
    return marked.drop("component_id", "fingerprint").join(labels, "print").select(
        *[column(c) for c in kept], F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4,
                         radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``key``.

    Rows with a NULL key cannot be told apart and stay.
    """
    groups = near_duplicates(docs.select(column(key).alias("key"), column(text).alias("text")), "text", "key", words,
                             radius)
    copies = groups.where("key != component_id").select(F.col("key").alias("copy")).distinct()
    return docs.join(copies, column(key) == F.col("copy"), "left_anti")
