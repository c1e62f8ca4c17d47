"""Near-duplicate documents by word overlap: a Jaccard join over parity sketches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.rows import column, stored

LARGEST = [int(4 * 1.5**band) for band in range(60)]  # set in each size band
BITS = 4096  # of the sketch that filters pairs before they are compared
BROADCAST_ROWS = 500_000
SIEVE_BITS = 16  # for each text that must pass
ODD = 0x9E3779B97F4A7C15
SETS = "struct<size: long, id: long, cells: array<long>, sets: array<long>, a: array<long>, b: array<long>>"
LINKS = "a long, b long"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter.

    Words are separated by ASCII white space and A-Z are lower-cased.
    """
    tokens = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    run = min(words, len(tokens))
    if not run:
        return hashes
    return distinct(np.convolve(hashes, np.array([pow(ODD, i + 1, 1 << 64) for i in range(run)], np.uint64), "valid"))


def set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def cells(hashes: np.ndarray, share: Fraction) -> np.ndarray:
    """Cells of a set's parity sketches, of which similar but different sets have one in common.

    A sketch is cut into cells.  Each shingle falls in one cell and flips the
    bits of its hash there, so two sketches differ in no more cells than the
    sets have shingles of their own.  With more filled cells than that, one must
    be equal, also if each set takes only the fullest ones, which unlike sets
    hardly ever share.  A set that fills too few cells takes part with a finer
    sketch too.  Sketches are made for each band of sizes in which the set can
    meet similar ones.
    """
    size, found = len(hashes), []
    apart = (1 - share) / (1 + share)
    for band in sorted({bisect_left(LARGEST, n) for n in (size, int(size / share))}):
        most = int((size + LARGEST[band]) * apart)  # shingles that only one of two similar sets has
        count, salt = 5 * int(2 * LARGEST[band] * apart) // 4 + 1, band
        while most:
            cell = (hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            values = mix(mix(np.bitwise_xor.reduceat(hashes, starts)) + cell[starts] * np.uint64(4096) + np.uint64(salt))
            fullest = np.lexsort((values, -np.diff(np.append(starts, size))))
            found.append(values[fullest[:most + 1]])
            if len(values) > most:
                break
            count, salt = 2 * count, salt + len(LARGEST)
    return np.concatenate([hashes[:0], *found])


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: from the smallest of each connected group to every other."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        least, new = np.minimum(label[u], label[v]), label.copy()
        np.minimum.at(new, u, least)
        np.minimum.at(new, v, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[far]], nodes[far]


def first_partners(values: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct cells, the smallest set with each, and links (a, b) that connect all sets with a common cell."""
    order = np.lexsort((sets, values))
    values, sets = values[order], sets[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    least = sets[new][np.cumsum(new) - 1]
    return values[new], sets[new], *star_links(least[least != sets], sets[least != sets])


def _lists(last: np.ndarray, rows: int) -> pa.ListArray:
    """A column of empty lists but for the last row."""
    return pa.ListArray.from_arrays(pa.array([0] * rows + [len(last)], pa.int32()), pa.array(last, pa.int64()))


def sketch_column(text: Column, words: int, share: Fraction, rows: int = 4096) -> Column:
    """Size and id of each text's shingle set, in blocks of at most ``rows`` texts.

    The last row of a block also has the block's cells, each with one set, and
    the links among sets of the block that share a cell.
    """

    @F.arrow_udf(SETS)
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                sizes, ids, seen = [], [], {}
                for text in batch.slice(at, rows):
                    own = shingles(text.as_py(), words)
                    sizes.append(len(own))
                    ids.append(set_id(own))
                    if len(own) and ids[-1] not in seen:
                        seen[ids[-1]] = cells(own, share)
                values = np.concatenate([np.empty(0, np.uint64), *seen.values()]).view(np.int64)
                sets = np.repeat(np.array([*seen], np.int64), [len(v) for v in seen.values()])
                yield pa.StructArray.from_arrays(
                    [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     *[_lists(found, len(ids)) for found in first_partners(values, sets)]],
                    ["size", "id", "cells", "sets", "a", "b"])

    return sketches(text)


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """All members of a column of lists."""
    lists = table.column(name)
    return (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists).flatten().to_numpy(zero_copy_only=False)


def candidates(blocks: DataFrame, part: int = 2_000_000) -> DataFrame:
    """Links (a, b) that connect all sets with a common cell.

    ``blocks`` has what ``sketch_column`` gives for blocks.  Cells are dealt by
    value, ``part`` to a task; a cell that very many sets have comes once from
    each block.
    """
    total = blocks.agg(F.sum(F.size("cells"))).first()[0] or 0
    parts = total // part + 8

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, sets in zip(batch.column(0), batch.column(1)):
                values, sets = (v.values.to_numpy() for v in (values, sets))
                # Values rise, so each part is one stretch of them.
                place = ((values.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                ends = pa.array([*starts, len(values)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[starts].astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(values)),
                     pa.ListArray.from_arrays(ends, pa.array(sets))], ["part", "cells", "sets"])

    def meet(group: pa.Table) -> pa.Table:
        _, _, a, b = first_partners(_flat(group, "cells"), _flat(group, "sets"))
        return pa.table([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = blocks.where(F.size("cells") > 0).select("cells", "sets").mapInArrow(
        deal, "part long, cells array<long>, sets array<long>")
    inside = blocks.select(F.explode(F.arrays_zip("a", "b")).alias("l")).select("l.a", "l.b")
    return dealt.groupBy("part").applyInArrow(meet, LINKS).unionByName(inside)


def similar_links(ids: np.ndarray, sets: list[np.ndarray], share: Fraction) -> tuple[list[int], list[int]]:
    """Links that connect all sets whose intersection is at least ``share`` of their union.

    Sets are taken by size.  A bit sketch, in which each shingle flips one bit,
    bounds the difference of two sets from below; only pairs within the bound
    are compared, and none that are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    flips = np.zeros((len(sets), BITS // 8), np.uint8)
    for row, own in zip(flips, sets):
        odd = np.bincount((own >> np.uint64(52)).astype(np.int64), minlength=BITS) & 1
        row[:] = np.packbits(odd.astype(np.uint8))
    flips = flips.view(np.uint64)
    root, left, right = np.arange(len(sets)), [], []
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(sizes, int(sizes[i] / share), "right"))
        others = i + 1 + np.flatnonzero(root[i + 1:end] != root[i])
        apart = np.bitwise_count(flips[others] ^ flips[i]).sum(axis=1)
        # Sets of sizes a and b that share enough differ in (a + b)(1 - share)/(1 + share) shingles at most.
        within = apart * (share.numerator + share.denominator) <= (sizes[others] + sizes[i]) * (
            share.denominator - share.numerator)
        for j in others[within].tolist():
            if root[i] == root[j]:
                continue
            place = np.searchsorted(sets[j], sets[i])
            common = int((sets[j][np.minimum(place, sizes[j] - 1)] == sets[i]).sum())
            if common * share.denominator >= (sizes[i] + sizes[j] - common) * share.numerator:
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
                left.append(int(ids[i]))
                right.append(int(ids[j]))
    return left, right


def tiled(members: DataFrame, tile: int) -> DataFrame:
    """Deal the sets of each component (size, component) to tasks: adds ``bin``, ``tiles``.

    Small components share a bin; one with more than ``tile`` shingles has a bin
    of its own and is cut into tiles.
    """
    totals = stored(members.groupBy("component").agg(F.sum("size").alias("total")), "candidates")
    bins = (totals.agg(F.sum("total")).first()[0] or 0) * 16 // tile + 8
    tiles = F.ceil(F.col("total") / tile).cast("int")
    return members.join(totals.select("component", tiles.alias("tiles")), "component").withColumn(
        "bin", F.when(F.col("tiles") > 1, F.col("component")).otherwise(F.pmod("component", F.lit(bins))))


def sieved(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``mark`` (long) may be among those of ``wanted``: all that are, and about a sixteenth of the others.

    Only a bitmap of two bytes for each wanted row goes to all tasks, so rows can
    be left out before a join shuffles them.
    """
    slot = F.pmod("mark", F.lit(max(1, wanted.count()) * SIEVE_BITS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = wanted.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return rows.join(F.broadcast(maps), bucket == F.col("__bucket")).where(found).select(*rows.columns)


def similar_sets(texts: DataFrame, words: int, share: Fraction) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``texts`` (text, id, component, bin, tiles).

    Only texts of one component are compared, each pair of its tiles on its own.
    """
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = texts.select("bin", "component", "text", F.explode(pairs).alias("pair")).select(
        "bin", "pair.i", "pair.j", "component", "text")

    def compare(group: pa.Table) -> pa.Table:
        together, a, b = {}, [], []
        for component, text in zip(group.column("component").to_pylist(), group.column("text")):
            found = shingles(text.as_py(), words)
            together.setdefault(component, {})[set_id(found)] = found
        for sets in together.values():
            left, right = similar_links(np.array([*sets], np.int64), [*sets.values()], share)
            a, b = a + left, b + right
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return dealt.groupBy("bin", "i", "j").applyInArrow(compare, LINKS)


def overlapping_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                          share: Fraction = Fraction(4, 5), tile: int = 4_000_000) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to the columns of ``docs`` but ``text``.

    A document is the set of its distinct runs of ``words`` words (the whole
    sequence, if it has fewer).  Two are linked when their intersection is at
    least ``share`` of their union; ``component_id`` is the smallest ``key``
    reachable over links, the own one included.  A NULL or wordless text has no
    shingles and no links.  Equal sets are reduced to one before the search.
    Rows with a NULL key get the component of their group (NULL where no row of
    it has a key); repeated rows stay; columns called like the added ones give way.

    Sets that have a cell of their parity sketches in common are candidates;
    each connected group of candidates is compared exactly.
    """
    kept = [c for c in docs.columns if (c != text or c == key) and c not in ("n_shingles", "component_id")]
    content = F.xxhash64(column(text))
    marked = stored(docs.select(*[column(c) for c in kept], content.alias("__text"),
                                sketch_column(column(text), words, share).alias("__set")), "shingles")
    near = connected_components(candidates(marked.select("__set.cells", "__set.sets", "__set.a", "__set.b")))
    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    first = F.min(F.struct(column(key).isNull(), column(key).alias("key"), F.col("__text").alias("content")))
    classes = stored(marked.where("__set.size > 0").groupBy("__set.id", "__set.size").agg(first.alias("first"))
                     .select("id", "size", "first.key", "first.content"), "classes")
    wanted = stored(tiled(classes.join(near, F.col("id") == F.col("node")).drop("node"), tile), "near")
    texts = docs.select(column(key).alias("own"), content.alias("hash"), column(text).alias("text"))
    if wanted.count() <= BROADCAST_ROWS:  # of about 60 bytes
        wanted = F.broadcast(wanted)
    else:  # the texts are shuffled, but hardly more than the wanted ones
        marks = wanted.select(F.xxhash64("key", "content").alias("mark"))
        texts = sieved(texts.withColumn("mark", F.xxhash64("own", "hash")), marks)
    texts = texts.join(wanted, F.col("own").eqNullSafe(F.col("key")) & (F.col("hash") == F.col("content")))
    linked = connected_components(similar_sets(texts, words, share))
    members = classes.join(linked, F.col("id") == F.col("node"), "left").select(
        "id", "key", F.coalesce("component", "id").alias("component"))
    least = stored(members.groupBy("component").agg(F.min("key").alias("component_id")), "least")
    labels = stored(members.join(least, "component").select(F.col("id").alias("__label"), "component_id"), "labels")
    # Without the cells, which must not be shuffled again.
    rows = marked.select(*[column(c) for c in kept], F.col("__set.size").alias("__size"), F.col("__set.id").alias("__id"))
    return rows.join(labels, F.col("__id") == F.col("__label"), "left").select(
        *[column(c) for c in kept], F.col("__size").alias("n_shingles"),
        F.when(F.col("__size") > 0, F.col("component_id")).otherwise(column(key)).alias("component_id"))
