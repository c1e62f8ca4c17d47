"""Runnable jobs over the text tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import alignment, mixing, neighbours, overlap, packing, pieces, quality, secrets, simhash, toxicity
from cabmeter.llm.labelled import fold, labelled_sample
from cabmeter.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near copies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, words=4, radius=4)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document in training sequences of 4096 ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


def piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, model).select("doc_id", "ids")
    decoded = pieces.decode_ids(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=5)


def _scored(spark: SparkSession, data_dir: str, label: str, folds: int, held: int, rows: int, fit, score,
            least: float) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = fit(*labelled_sample(docs, labels, label, fold(F.col("doc_id"), folds) != held, rows))
    return score(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str, rows: int = 2_000) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out, and at most ``rows`` others are learned from."""
    return _scored(spark, data_dir, "toxic", 5, 0, rows, toxicity.fit_toxicity, toxicity.score_toxicity, 0.5)


def good_documents(spark: SparkSession, data_dir: str, rows: int = 2_000) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out, and at most ``rows`` others are learned from."""
    return _scored(spark, data_dir, "quality", 4, 2, rows, quality.fit_quality, quality.score_quality, 0.7)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, and where they stand."""
    docs = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(listed(F.filter(found, lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                       listed(found).alias("spans"), count("guess"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents is not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held = fold(F.col("doc_id"), 5) == 1
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    scored = mixing.score_documents(docs.withColumn("held_out", held), ~F.col("held_out"), tuning)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")


def aligned_tokens(spark: SparkSession, data_dir: str, byte_tokenizer: str | None = None,
                   piece_model: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, byte_tokenizer or tokenizer_file("byte_bpe_50k.json"),
                                      piece_model or tokenizer_file("piece_bpe_32k.model"))


def overlapping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest doc_id among the documents that share four fifths of their five-word runs, over any chain."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return overlap.overlapping_documents(docs, words=5)
