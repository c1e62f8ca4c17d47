"""Pack documents into training sequences of fixed length by minimum bin slack."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabmeter.llm.rows import MADE, column, stored

PIECES = "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>"
MEMO_WORDS = 600_000


class WordTokenizer:
    """Ids of a word-level BPE tokenizer as little-endian 4-byte strings, remembered by word.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words side by side.  Strings of special tokens are ordinary
    text.  Words of Latin letters with closing punctuation go straight to the
    merge model; all others take the tokenizer's full path.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.full.encode_special_tokens = True
        self.model = self.full.model
        self.memo: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.marks = b".,;:!?*%$#&|"
        self.latin = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
        as_bytes = self.full.pre_tokenizer.pre_tokenize_str
        self.shown = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if c.isalpha()}
        self.packed = [i.to_bytes(4, "little") for i in range(self.full.get_vocab_size())]

    def part(self, text: bytes) -> bytes:
        shown = text.decode() if text.isascii() else text.decode().lower().translate(self.shown)
        found = self.parts[text] = b"".join([self.packed[token.id] for token in self.model.tokenize(shown)])
        return found

    def word(self, word: bytes) -> bytes:
        head, parts = word.rstrip(self.marks), self.parts
        if head.isalpha() or head and self.latin.fullmatch(head.decode()):
            low = head.lower()
            found = parts.get(low) or self.part(low)
            if len(head) < len(word):
                tail = word[len(head):]
                found += parts.get(tail) or self.part(tail)
        else:
            found = b"".join([self.packed[i] for i in self.full.encode(word.decode(), add_special_tokens=False).ids])
        self.memo[word] = found
        return found

    def __call__(self, text: str) -> bytes:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
            self.parts.clear()
        get, word = self.memo.get, self.word
        return b"".join([get(w) or word(w) for w in text.encode().split()])


def piece_column(text: Column, tokenizer: str, end_id: int, capacity: int) -> Column:
    """The pieces of each document: full sequences from its start on, then the rest."""

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = WordTokenizer(tokenizer)
        end = end_id.to_bytes(4, "little")
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]))
        for batch in batches:
            rows = []
            for text in batch:
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                rows.append([(at, min(capacity, total - at), zlib.crc32(ids[4 * at:4 * (at + capacity)]), total)
                             for at in range(0, total, capacity)])
            yield pa.array(rows, kind)

    return pieces(text)


def fill(left: Counter, room: int, rising: list[int] | None = None) -> Counter:
    """Take from the multiset ``left`` the lengths whose sum comes closest to ``room`` without exceeding it.

    Bit s of ``reach`` says that some choice among the lengths seen so far adds
    up to s.  Lengths come in falling order, their counts in powers of two, and
    the search ends when the sum ``room`` is reached.  Walking the steps back
    gives the counts chosen.  ``rising`` holds the lengths in order, if known.
    """
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    rising = sorted(left) if rising is None else rising
    for at in range(bisect_right(rising, room) - 1, -1, -1):
        length = rising[at]
        count, bundle = min(left[length], room // length), 1
        while count:
            bundle = min(bundle, count)
            steps.append((length, bundle, reach))
            reach |= reach << length * bundle & within
            count, bundle = count - bundle, bundle * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            total -= length * bundle
            chosen[length] += bundle
    return chosen


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every sequence starts with the longest piece left."""
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for i in order[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    left = Counter({length: len(rows) for length, rows in waiting.items()})
    rising = sorted(left)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    for first in order.tolist():
        length = int(lengths[first])
        if not left[length] or waiting[length][-1] != first:
            continue  # taken into an earlier sequence
        left[length] -= 1
        chosen = fill(left, capacity - length, rising) if length < capacity else Counter()
        left.subtract(chosen)
        chosen[length] += 1
        at = 0
        for size in sorted(chosen, reverse=True):
            if not left[size]:
                rising.pop(bisect_left(rising, size))
            for _ in range(chosen[size]):
                row = waiting[size].pop()
                sequence[row], offset[row] = number, at
                at += size
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, text: str = "text",
                   key: str = "doc_id", group_tokens: int = 16_000_000) -> DataFrame:
    """Cut documents into pieces and place each piece in a sequence of at most ``capacity`` ids.

    A document is its tokenizer ids and ``end_id``; NULL and empty texts are
    ``end_id`` alone.  Documents longer than a sequence fill whole ones first.
    Pieces are dealt by hash into groups of about ``group_tokens`` ids, and each
    group is packed on its own: it leaves at most a few sequences that are not
    full, about one in ``group_tokens / capacity``.

    Returns a row per piece: ``key``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur; NULL keys stay NULL.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.dumps(json.load(file))
    fields = ["start", "length", "ids_crc32", "doc_tokens"]
    cut = docs.select(column(key).alias("key"), piece_column(column(text), tokenizer, end_id, capacity).alias(MADE))
    cut = stored(cut.select("key", F.explode_outer(MADE).alias(MADE)).select("key", *[F.col(MADE)[f].alias(f) for f in fields]),
                 "packing")
    total = cut.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // group_tokens) or 1
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("key", "start", "ids_crc32"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key", "start", "ids_crc32"], ignore_index=True)
        number, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["part"] * (1 << 32) + number, offset=offset).drop(columns="part")

    schema = f"key {cut.schema['key'].dataType.simpleString()}, " + ", ".join(
        f"{f} long" for f in [*fields, "sequence_id", "offset"])
    return dealt.groupBy("part").applyInPandas(place, schema).withColumnRenamed("key", key)
