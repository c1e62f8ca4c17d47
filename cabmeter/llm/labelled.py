"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import column


def fold(key: Column, folds: int) -> Column:
    """Number from 0 of the fold that a key falls in: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, rows: int,
                    text: str = "text", key: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their key.

    ``keep`` is a condition on the label table's key; labels other than 0 and 1
    (NULL too) and documents without a text are left out.
    """
    known = labels.where(keep & column(label).isin(0, 1)).select(column(key).alias("key"), column(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(rows)
    texts = docs.where(column(text).isNotNull()).select(column(key).alias("key"), column(text).alias("text"))
    found = texts.join(F.broadcast(chosen), "key").orderBy(F.xxhash64("key"), "text", "label").toPandas()
    return found["text"].tolist(), found["label"].to_numpy(float)
