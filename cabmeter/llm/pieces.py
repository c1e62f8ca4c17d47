"""SentencePiece ids of whole texts, with the byte span of the original text that each id covers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, with_fields

BLANK = "▁"  # how the vocabulary writes a blank
ENCODED = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
MEMO_UNITS = 400_000


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """(number, value, raw bytes) of each field of a serialized protocol message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        began = at
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            value = data[at:at + size]
            at += size
        yield tag >> 3, value, data[began:at]


class Normalizer:
    """The model's text normalization, keeping for each output byte the input byte it came from.

    At each position the longest prefix found in the compiled character map is
    replaced by its target; other characters stay.  Then extra blanks go and a
    blank is put in front where the model says so, and blanks are written as in
    the vocabulary.
    """

    def __init__(self, model: bytes):
        spec = next((value for number, value, _ in message_fields(model) if number == 3), b"")
        options = {number: value for number, value, _ in message_fields(spec)}
        charmap = options.get(2, b"")
        self.front = bool(options.get(3, 1))
        self.squeeze = bool(options.get(4, 1))
        size = int.from_bytes(charmap[:4], "little")
        self.units = np.frombuffer(charmap[4:4 + size], "<u4").tolist()
        self.targets = charmap[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``text`` from ``at`` on, and its target."""
        units, found = self.units, None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = offset(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            leaf = units[node] >> 8 & 1
            node ^= offset(units[node])
            if leaf:
                begin = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[begin:self.targets.index(b"\0", begin)]
        return found

    def mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size = 1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            length, target = self.longest(text, at) or (size, text[at:at + size])
            source += range(at, at + length) if target == text[at:at + length] else [at] * len(target)
            out += target
            at += length
        return bytes(out), np.array(source, np.int64)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalized text and the input offset of each of its bytes, the input's length last."""
        out, source = self.mapped(text) if self.units else (text, np.arange(len(text)))
        if self.squeeze:
            byte = np.frombuffer(out, np.uint8)
            blank = byte == 32
            keep = ~blank | np.append(~blank[1:], False)
            keep &= ~(blank & (np.cumsum(~blank) == 0))
            out, source = byte[keep].tobytes(), source[keep]
        if self.front and out:
            out, source = b" " + out, np.append(source[0], source)
        widths = np.where(np.frombuffer(out, np.uint8) == 32, 3, 1)
        return out.replace(b" ", BLANK.encode()), np.append(np.repeat(source, widths), len(text))


def plain_model(model: bytes) -> bytes:
    """The same model for text that is normalized already."""
    spec = b"\x0a\x08identity\x18\x00\x20\x00\x28\x00"
    rest = b"".join(raw for number, _, raw in message_fields(model) if number != 3)
    return rest + b"\x1a" + bytes([len(spec)]) + spec


class Encoder:
    """Encode texts unit by unit, remembering the ids of units seen before.

    A unit is a run of blanks with what follows up to the next blank.  Where no
    piece of the vocabulary holds a blank after another character, no piece can
    span two units, so their ids side by side are those of the whole text.
    Other vocabularies get each text as one unit.
    """

    def __init__(self, model: bytes):
        self.normalize = Normalizer(model)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=plain_model(model))
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(number == 1 and dict((n, v) for n, v, _ in message_fields(value)).get(3) == 4
               for number, value, _ in message_fields(model)):
            raise ValueError("models with user-defined symbols are not supported")
        self.lengths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.split = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.units = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.memo: dict[str, bytes] = {}
        self.unknown: dict[str, np.ndarray] = {}

    def learn(self, units: list[str]) -> None:
        found = self.processor.encode(units, num_threads=1)
        flat = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = list(accumulate(map(len, found), initial=0))
        self.memo.update((u, flat[4 * a:4 * b]) for u, a, b in zip(units, ends, ends[1:]))
        no_piece = self.processor.unk_id()
        for unit in (u for u, ids in zip(units, found) if no_piece in ids):
            parts = self.processor.encode(unit, out_type="immutable_proto").pieces
            self.unknown[unit] = np.array([len(p.surface.encode()) for p in parts])

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and where each id's span of the UTF-8 text begins and ends."""
        normal = [self.normalize(text.encode()) for text in texts]
        units = [self.units.findall(out.decode()) if self.split else [out.decode()] for out, _ in normal]
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
            self.unknown.clear()
        self.learn(list({u for own in units for u in own if u not in self.memo}))
        for (_, source), own in zip(normal, units):
            ids = np.frombuffer(b"".join([self.memo[u] for u in own]), np.int32)
            sizes = self.lengths[ids]
            if self.unknown and self.processor.unk_id() in ids:
                sizes = np.concatenate([self.unknown.get(u, self.lengths[np.frombuffer(self.memo[u], np.int32)])
                                        for u in own])
            cuts = source[np.append(0, np.cumsum(sizes))].astype(np.int32)
            yield ids, cuts[:-1], cuts[1:]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode_column(text: Column, model: bytes) -> Column:
    """Struct of ``ids``, ``starts`` and ``ends`` (byte offsets in the UTF-8 text) of a text column."""

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = list(encoder([t or "" for t in batch.slice(at, 256).to_pylist()]))
                yield pa.StructArray.from_arrays([_lists([r[i] for r in rows]) for i in range(3)],
                                                 ["ids", "starts", "ends"])

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """The text that the model gives for a column of id arrays; NULL counts as no ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256).to_pylist()
                yield pa.array([processor.decode(row or []) for row in rows], pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends`` to ``docs``: SentencePiece ids of the whole text and their spans.

    Ids are those of the library for the model in ``model_file`` (read here, not
    by the workers), without begin and end ids.  ``starts`` and ``ends`` are byte
    offsets in the original UTF-8 text; ids that normalization put in cover no
    bytes.  A NULL or empty text has no ids.  Columns called like the added ones
    give way; repeated rows stay.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    return with_fields(docs, encode_column(column(text), model), ["ids", "starts", "ends"])


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for."""
    with open(model_file, "rb") as file:
        model = file.read()
    return with_fields(docs, F.struct(decode_column(column(ids), model).alias("decoded")), ["decoded"])
