"""Align the tokens of two tokenizers by byte offsets, and count which of their ids go together."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.llm.rows import MADE, column, stored

# How byte-level BPE vocabularies of this kind cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK = "▁"  # how the piece vocabulary writes a blank
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
MARKS = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + (
    ", groups_sha256: string, block: long, pairs: array<long>, times: array<int>, seen: array<long>, docs: array<int>>")
LARGE_GROUP = 4096
STRIDE = 8  # values that start their search at the same place
BLOCK = "__block"


def byte_vocabulary(definition: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE tokenizer file but its special ones.

    Such files write printable bytes as the character of that number, and the
    others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def gallop(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place of the first item of ``ends`` not below each value; both rise, and the last item is above all values.

    Galloping search for many values at once: from the place of an earlier value
    on, the step doubles until it reaches the wanted one, then bisection finds the place.
    """
    low = np.repeat(np.searchsorted(ends, values[::STRIDE]), STRIDE)[:len(values)]
    high, step, last = low, 1, len(ends) - 1
    while (below := ends[high] < values).any():
        low = np.where(below, high + 1, low)
        high = np.minimum(high + below * step, last)
        step *= 2
    while (low < high).any():
        middle = (low + high) >> 1
        below = ends[middle] < values
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def common_ends(shorter: Sequence[int], longer: Sequence[int]) -> tuple[list[int], list[int]]:
    """Where two rising lists hold equal values: the indices in each."""
    values, ends = np.asarray(shorter, np.int64), np.append(np.asarray(longer, np.int64), np.iinfo(np.int64).max)
    place = gallop(values, ends)
    found = np.flatnonzero(ends[place] == values)
    return found.tolist(), place[found].tolist()


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs, written ``a * width + b``, of tokens that share a group, and how often each occurs.

    Group g holds the tokens from ``cuts[g]`` to ``cuts[g + 1]`` of each list.
    Repeated ids of a large group are counted before they are paired.
    """
    sizes_a, sizes_b = np.diff(cuts_a), np.diff(cuts_b)
    links = sizes_a * sizes_b
    large = np.flatnonzero(links > LARGE_GROUP)
    small = np.where(links > LARGE_GROUP, 0, links)
    group = np.repeat(np.arange(len(small)), small)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    first = cuts_a[:-1][group] + inside // sizes_b[group]
    second = cuts_b[:-1][group] + inside % sizes_b[group]
    pairs, times = np.unique(a[first] * width + b[second], return_counts=True)
    if len(large):
        parts, counts = [pairs], [times]
        for g in large.tolist():
            ids_a, n_a = np.unique(a[cuts_a[g]:cuts_a[g + 1]], return_counts=True)
            ids_b, n_b = np.unique(b[cuts_b[g]:cuts_b[g + 1]], return_counts=True)
            parts.append((ids_a[:, None] * width + ids_b).ravel())
            counts.append((n_a[:, None] * n_b).ravel())
        pairs, place = np.unique(np.concatenate(parts), return_inverse=True)
        times = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    return pairs, times


class Aligner:
    """Tokens of a text by a byte-level BPE (A) and a SentencePiece model (B), cut where both end."""

    def __init__(self, definition: str, model: bytes):
        ranks = byte_vocabulary(definition)
        self.first = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.width = self.second.get_piece_size()
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(BLANK, " ").encode()
                        for i, piece in enumerate(map(self.second.id_to_piece, range(self.width)))]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(token) for token in self.bytes_b])
        self.names = np.array([str(i).encode().ljust(7, b"\0") + b"," for i in range(max(self.width, len(self.sizes_a)))], "S8")

    def __call__(self, text: str | None) -> tuple | None:
        """Token and group counts, the groups' digest, and the linked id pairs; None without common bytes."""
        if not text:
            return None
        b = self.second.encode(text, num_threads=1)
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return None
        a = self.first.encode_to_numpy(" " + text)
        ids_a, ids_b = a.astype(np.int64), np.fromiter(b, np.int64, len(b))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        if len(a) <= len(b):
            last_a, last_b = common_ends(ends_a, ends_b)
        else:
            last_b, last_a = common_ends(ends_b, ends_a)
        cuts_a, cuts_b = np.array([-1, *last_a]) + 1, np.array([-1, *last_b]) + 1
        pairs, times = linked_pairs(ids_a, ids_b, cuts_a, cuts_b, self.width)
        digest = hashlib.sha256(self.written(ids_a, ids_b, cuts_a, cuts_b)).hexdigest()
        return len(a), len(b), len(last_a), int(times.sum()), digest, pairs, times

    def written(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2``: each id takes eight bytes, the last for the sign behind it, until all are placed."""
        made = np.empty(len(a) + len(b), "S8")
        made[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = self.names[a]
        made[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = self.names[b]
        signs = made.view(np.uint8)[7::8]
        signs[cuts_a[1:] + cuts_b[:-1] - 1] = ord("|")
        signs[cuts_a[1:] + cuts_b[1:] - 1] = ord(";")
        return made.tobytes().translate(None, b"\0")[:-1]


def _lists(rows: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, kind), *rows]).astype(kind)))


def aligned_column(text: Column, definition: str, model: bytes, rows: int = 2048) -> Column:
    """What ``Aligner`` finds in each text, in blocks of at most ``rows`` texts.

    The last row of a block also lists the id pairs that the block holds and in
    how many of its documents each stands.
    """

    @F.arrow_udf(MARKS)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        align = Aligner(definition, model)
        block = TaskContext.get().partitionId() << 32
        nothing = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            for at in range(0, len(batch), rows):
                found = [align(text.as_py()) or nothing for text in batch.slice(at, rows)]
                seen, docs = np.unique(np.concatenate([f[5] for f in found]), return_counts=True)
                rest = [seen[:0]] * (len(found) - 1)
                yield pa.StructArray.from_arrays(
                    [*[pa.array([f[i] for f in found], pa.int64()) for i in range(4)],
                     pa.array([f[4] for f in found], pa.string()), pa.array([block] * len(found), pa.int64()),
                     _lists([f[5] for f in found], np.int64), _lists([f[6] for f in found], np.int32),
                     _lists([*rest, seen], np.int64), _lists([*rest, docs], np.int32)],
                    [*COUNTS, "groups_sha256", "block", "pairs", "times", "seen", "docs"])
                block += 1

    return aligned(text)


def _summed(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    return total[offsets[1:]] - total[offsets[:-1]]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a SentencePiece model (B) line up in each document.

    A reads the text with a blank in front, as B puts one there itself.  Bytes
    at which tokens of both end cut them into groups, and two tokens are linked
    when they share a group.  A pair of ids counts in how many documents of the
    whole table it is linked.

    Returns the columns of ``docs`` but ``text``, and ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the highest count
    of all pairs with that A id, ties included), ``count_sum`` (counts summed
    over the links) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2``.  A text that is NULL, empty or not the same bytes in both
    vocabularies has zeros and an empty digest.  Columns called like the added
    ones give way; repeated rows count and stay.  Both files are read here, not
    by the workers.

    Pairs are looked up once for each block of documents, not for each document.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    added = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in docs.columns if c != text and c not in added]
    rows = docs.select(*[column(c) for c in kept], aligned_column(column(text), definition, model).alias(MADE))
    rows = stored(rows, "aligned").withColumn(BLOCK, F.col(MADE)["block"])
    seen = rows.select(BLOCK, F.explode(F.arrays_zip(F.col(MADE)["seen"].alias("pair"), F.col(MADE)["docs"].alias("docs")))
                       .alias("s")).select(BLOCK, "s.pair", "s.docs")
    counts = stored(seen.groupBy("pair").agg(F.sum("docs").alias("docs")), "pairs")
    counts = counts.withColumn("a", F.expr(f"pair div {width}"))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))  # a row for each id of A at most
    known = seen.select(BLOCK, "pair").join(
        counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pair")
    known = known.select(F.col(BLOCK).alias("in_block"), "pair", "docs", "best")
    schema = T.StructType([*[docs.schema[c] for c in kept],
                           *[T.StructField(c, T.StringType() if c == "groups_sha256" else T.LongType()) for c in added]])

    def look_up(own: pa.Table, table: pa.Table) -> pa.Table:
        made = own.column(MADE).combine_chunks()
        made = made.chunk(0) if isinstance(made, pa.ChunkedArray) else made
        table = table.sort_by("pair")
        pairs = made.field("pairs")
        offsets = pairs.offsets.to_numpy()
        offsets = offsets - offsets[0]
        place = np.searchsorted(table.column("pair").to_numpy(), pairs.flatten().to_numpy())
        times = made.field("times").flatten().to_numpy().astype(np.int64)
        n_best = _summed(times * table.column("best").to_numpy()[place], offsets)
        count_sum = _summed(times * table.column("docs").to_numpy()[place], offsets)
        return pa.table([*[own.column(c) for c in kept], *[made.field(c) for c in COUNTS], pa.array(n_best),
                         pa.array(count_sum), made.field("groups_sha256")], names=[*kept, *added])

    needed = F.struct(*[F.col(MADE)[c].alias(c) for c in (*COUNTS, "groups_sha256", "pairs", "times")]).alias(MADE)
    return (rows.select(*[column(c) for c in kept], needed, BLOCK).groupBy(BLOCK)
            .cogroup(known.groupBy("in_block")).applyInArrow(look_up, schema))
