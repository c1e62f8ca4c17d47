"""Document quality by attention over passages, learned from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, with_fields

PASSAGE = 64  # words
HIDDEN = 12
MARKS = b".,;:!?'\"-()"


def byte_classes() -> np.ndarray:
    """Class of each byte value: blank, line break, lower and upper case, digit, mark, other sign, beyond ASCII."""
    classes = np.full(256, 7, np.uint8)
    classes[:128] = 6
    for number, members in enumerate((b" \t\r\v\f", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", MARKS)):
        classes[list(members)] = number
    return classes


CLASSES = byte_classes()


def passages(text: str) -> np.ndarray:
    """A row of figures for each passage of ``PASSAGE`` words of the whole text; a wordless text is one passage.

    Shares of byte classes, length and variety of words, repetition of the word
    before and of the one two before, words that end a sentence, and the share
    of the commonest word.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros((1, 14), np.float32)
    cuts = range(0, len(words), PASSAGE)
    byte = np.frombuffer(data, np.uint8)
    kinds = CLASSES[byte]
    filled = kinds > 1
    starts = np.flatnonzero(filled & np.append(True, ~filled[:-1]))[::PASSAGE]
    starts = starts[:len(cuts)]
    starts[0] = 0
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(byte))))
    counts = np.bincount(owner * 8 + kinds, minlength=8 * len(starts)).reshape(-1, 8)
    rows = np.empty((len(starts), 14), np.float32)
    size = counts.sum(axis=1)
    rows[:, :8] = counts / size[:, None]
    for row, at in zip(rows, cuts):
        own = words[at:at + PASSAGE]
        n = len(own)
        different = set(own)
        row[8:] = (sum(map(len, own)) / n / 10, len(different) / n, sum(map(bytes.__eq__, own, own[1:])) / n,
                   sum(map(bytes.__eq__, own, own[2:])) / n, sum([w[-1] in b".!?" for w in own]) / n, n / PASSAGE)
    rows[:, 1] *= 10
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def attend(model: dict, rows: np.ndarray, starts: np.ndarray) -> tuple:
    """Encode all passages, weight them within their documents by gated attention, and score the weighted sums."""
    encoded = np.tanh(rows @ model["encode"] + model["encode0"])
    told, gate = np.tanh(encoded @ model["tell"]), sigmoid(encoded @ model["gate"])
    logit = (told * gate) @ model["attend"]
    sizes = np.diff(np.append(starts, len(rows)))
    lifted = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
    share = lifted / np.repeat(np.add.reduceat(lifted, starts), sizes)
    whole = np.add.reduceat(encoded * share[:, None], starts, axis=0)
    return encoded, told, gate, sizes, share, whole, sigmoid(whole @ model["score"] + model["score0"])


def slopes(model: dict, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
    """Gradient of the mean log loss."""
    encoded, told, gate, sizes, share, whole, p = attend(model, rows, starts)
    error = (p - labels) / len(labels)
    by_row = np.repeat(error, sizes)[:, None] * model["score"]
    gain = (by_row * encoded).sum(axis=1)
    back = share * (gain - np.repeat(np.add.reduceat(gain * share, starts), sizes))
    told_back = back[:, None] * model["attend"] * gate * (1 - told ** 2)
    gate_back = back[:, None] * model["attend"] * told * gate * (1 - gate)
    encoded_back = by_row * share[:, None] + told_back @ model["tell"].T + gate_back @ model["gate"].T
    inner = encoded_back * (1 - encoded ** 2)
    return {"encode": rows.T @ inner, "encode0": inner.sum(axis=0), "tell": encoded.T @ told_back,
            "gate": encoded.T @ gate_back, "attend": (told * gate).T @ back, "score": whole.T @ error,
            "score0": error.sum()}


def fit_quality(texts: list[str], labels: np.ndarray, steps: int = 400, rate: float = 0.03, seed: int = 7) -> dict:
    """Fit encoder, attention and score together by Adam on all given documents."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (14, HIDDEN), "encode0": (HIDDEN,), "tell": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "score0": ()}
    model = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}
    bags = [passages(t) for t in texts] or [np.zeros((1, 14), np.float32)]
    labels = labels if len(texts) else np.array([0.5])
    rows = np.concatenate(bags).astype(float)
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    rows = (rows - mean) / spread
    first, second = {n: 0.0 for n in model}, {n: 0.0 for n in model}
    for step in range(1, steps + 1):
        for name, slope in slopes(model, rows, starts, labels).items():
            slope = slope + 1e-4 * model[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope ** 2
            move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            model[name] = model[name] - rate * (1 - step / (steps + 1)) * move
    return model | {"mean": mean, "spread": spread}


def score_texts(model: dict, texts: list[str]) -> np.ndarray:
    if not texts:
        return np.empty(0)
    bags = [passages(t) for t in texts]
    rows = (np.concatenate(bags) - model["mean"]) / model["spread"]
    return attend(model, rows, np.cumsum([0, *map(len, bags)])[:-1])[-1]


def quality_column(text: Column, model: dict) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [score_texts(model, [t or "" for t in batch.slice(at, 256).to_pylist()])
                     for at in range(0, len(batch), 256)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)


def score_quality(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is good, to ``docs``.

    All passages of the whole text are read; NULL and empty texts are scored as
    one empty passage.  A column called ``score`` gives way; repeated rows stay.
    """
    return with_fields(docs, F.struct(quality_column(column(text), model).alias("score")), ["score"])
