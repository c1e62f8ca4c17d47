"""Toxicity by a subsequence string kernel and a support vector machine over Nyström landmarks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, with_fields

ORDER = 3  # characters of a subsequence
SPAN = 5  # characters that a subsequence may stretch over
DECAY = 0.6  # weight of each character skipped
SLOTS = 1 << 16
WINDOW = 12  # words of a sentence
MEMO_WORDS = 400_000
PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
SPELLED = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words; letters written apart ("a b c d") are one word."""
    return SPELLED.sub(lambda m: "".join(m[0].split()), text.lower()).split()


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: word numbers, hashed subsequences and their weight.

    The kernel of two words is the sum, over the subsequences of ``ORDER``
    characters that both hold, of the product of their weights.  Words carry a
    mark at either end; characters put into a word only lower the weight.
    """
    flat = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), int, len(words)) + 2)
    for pattern in PATTERNS:
        size = len(flat) - pattern[-1]
        if size > 0:
            inside = np.flatnonzero(owner[:size] == owner[pattern[-1]:])
            mixed = np.zeros(len(inside), np.uint64)
            for step in pattern:
                mixed = (mixed + flat[inside + step]) * np.uint64(0x9E3779B97F4A7C15)
            yield owner[inside], (mixed >> np.uint64(48)).astype(np.int64), DECAY ** (pattern[-1] + 1 - ORDER)


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Values of the linear functions ``weights`` (a row for each slot) for each word, scaled by the word's own size."""
    total = np.zeros((len(words), *weights.shape[1:]), np.float32)
    size = np.full(len(words), 1e-9)
    for owner, slots, weight in subsequences(words):
        if len(owner):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            total[owner[starts]] += np.add.reduceat(weights[slots], starts, axis=0) * np.float32(weight)
            size[owner[starts]] += np.diff(np.append(starts, len(owner))) * weight ** 2
    return total / np.sqrt(size).astype(np.float32).reshape(-1, *[1] * (weights.ndim - 1))


def kernel_rows(words: list[str]) -> np.ndarray:
    """Explicit kernel features of a few words, one row each, of length 1."""
    rows = np.zeros((len(words), SLOTS), np.float32)
    for owner, slots, weight in subsequences(words):
        np.add.at(rows, (owner, slots), np.float32(weight))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def summary(scores: np.ndarray) -> list[float]:
    """What a document's word scores say: its worst sentence, worst word, share and number of bad words."""
    if not len(scores):
        return [0.0] * 5
    total = np.append(0, np.cumsum(scores))
    width = min(WINDOW, len(scores))
    bad = np.maximum(scores - 0.5, 0)
    return [float((total[width:] - total[:-width]).max()) / width, float(scores.max()), float(bad.mean()) * 10,
            float(np.log1p(bad.sum())), float(np.log1p(len(scores))) / 10]


def hinge_machine(x: np.ndarray, y: np.ndarray, steps: int = 150, keep: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes counting alike."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    weights, moved = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    spread = sum((x[i:i + 4096] * share[i:i + 4096, None]).T @ x[i:i + 4096] for i in range(0, len(x), 4096))
    rate = np.float32(0.5 / (np.linalg.eigvalsh(spread)[-1] + keep))
    for step in range(steps):
        ahead = weights + moved * np.float32(step / (step + 3))
        loss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * (x.T @ (share * y * loss) - np.float32(keep) * ahead)
        weights, moved = new, new - weights
    return weights


def logistic(x: np.ndarray, y: np.ndarray, keep: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + keep * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + keep * np.eye(x.shape[1])
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(texts: list[str], labels: np.ndarray, landmarks: int = 192) -> tuple[np.ndarray, np.ndarray]:
    """Kernel weights by hashed subsequence, and the weights that turn a summary into a probability.

    Landmarks are the words that most favour either class.  Most sentences of a
    toxic document are clean, so only those with a toxic landmark are taken for
    toxic.  Sentences, cut from the labelled texts, are mapped to their kernels with the landmarks, whitened
    by the landmarks' own kernel; the support vector machine is linear there.
    Its weights are then carried back to subsequences, so scoring a text does
    not need the landmarks.
    """
    number: dict[str, int] = {}
    bags = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int32) for t in texts]
    vocabulary = list(number)
    del number
    found = np.zeros((2, len(vocabulary)))
    for bag, label in zip(bags, labels):
        found[int(label), np.unique(bag)] += 1
    expected = found[0] * labels.sum() / max(1, len(labels) - labels.sum())
    ranked = np.argsort((found[1] - expected) / np.sqrt(found[1] + expected + 1), kind="stable")
    ranked = ranked[found.sum(axis=0)[ranked] > 1]
    chosen = np.union1d(ranked[-(landmarks * 3 // 4):], ranked[:landmarks // 4])
    if not len(chosen) or not 0 < labels.sum() < len(labels):
        return np.zeros(SLOTS, np.float32), np.append(np.zeros(5), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    features = kernel_rows([vocabulary[i] for i in chosen])
    values, vectors = np.linalg.eigh((features @ features.T).astype(float))
    good = values > 1e-6
    basis = (vectors[:, good] / np.sqrt(values[good])).T.astype(np.float32) @ features  # whitened landmarks
    del features
    by_slot = np.ascontiguousarray(basis.T)
    mapped = np.empty((len(vocabulary), len(basis)), np.float32)
    for i in range(0, len(vocabulary), 1000):
        mapped[i:i + 1000] = word_scores(vocabulary[i:i + 1000], by_slot)
    del by_slot
    sentences = [np.add.reduceat(mapped[bag], np.arange(0, len(bag), WINDOW), axis=0) for bag in bags if len(bag)]
    del mapped
    insulting = np.zeros(len(vocabulary), bool)
    insulting[ranked[-(landmarks * 3 // 4):]] = True
    telling = np.concatenate([np.logical_or.reduceat(insulting[bag], np.arange(0, len(bag), WINDOW))
                              for bag in bags if len(bag)])
    sides = np.repeat([1.0 if label else -1.0 for bag, label in zip(bags, labels) if len(bag)], list(map(len, sentences)))
    kept = telling | (sides < 0)
    slots = hinge_machine(np.concatenate(sentences)[kept], sides[kept].astype(np.float32)) @ basis
    scores = np.concatenate([word_scores(vocabulary[i:i + 10_000], slots) for i in range(0, len(vocabulary), 10_000)])
    scale = np.quantile(np.abs(scores), 0.999) + 1e-9
    summaries = np.array([summary(scores[bag] / scale) for bag in bags])
    return slots / np.float32(scale), logistic(summaries, labels)


def toxicity_column(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots, final = model
        memo: dict[str, float] = {}
        for batch in batches:
            out = []
            for at in range(0, len(batch), 256):
                bags = [words_of(t or "") for t in batch.slice(at, 256).to_pylist()]
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                new = list({w for bag in bags for w in bag if w not in memo})
                if new:
                    memo.update(zip(new, word_scores(new, slots).tolist()))
                rows = np.array([summary(np.array([memo[w] for w in bag])) for bag in bags])
                out.append(1 / (1 + np.exp(-np.clip(rows @ final[:-1] + final[-1], -30, 30))))
            yield pa.array(np.concatenate([np.empty(0), *out]))

    return score(text)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is toxic, to ``docs``.

    Whole texts are read; NULL and empty ones get the score of a text without
    words.  A column called ``score`` gives way; repeated rows stay.
    """
    return with_fields(docs, F.struct(toxicity_column(column(text), model).alias("score")), ["score"])
