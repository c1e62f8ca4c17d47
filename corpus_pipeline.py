"""From raw documents to packed training sequences.

Keeps good documents, drops toxic ones and near copies, masks credentials and
packs what remains.  Each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import packing, quality, secrets, simhash, toxicity
from cabmeter.llm.labelled import labelled_sample
from cabmeter.llm.queries import tokenizer_file
from cabmeter.session import run_folder
from cabmeter.sources.tables import read_table

LABELLED_ROWS = 2_000


def _labels(spark: SparkSession, docs: DataFrame, sf_dir: str, label: str) -> tuple:
    return labelled_sample(docs, read_table(spark, sf_dir, "labels"), label, F.lit(True), LABELLED_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is 0.7 or more."""
    model = quality.fit_quality(*_labels(spark, docs, sf_dir, "quality"))
    return quality.score_quality(docs, model).where("score >= 0.7").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5."""
    model = toxicity.fit_toxicity(*_labels(spark, docs, sf_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=4, radius=4)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their text masked."""
    masked = secrets.mask_secrets(secrets.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
