"""The operators applied to the tables of a data folder, each on all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (
    byte_bpe,
    exact_search,
    language_tagger,
    lexical_search,
    license_templates,
    line_dedup,
    ngram_join,
    packing,
    perspectives,
    repeats,
    simhash,
    token_alignment,
    toxicity,
)
from basketflow.llm.tables import hand_over_few_rows


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are similar by 0.9 or more."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), width=3, percent=90)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of 400-byte strings that also start elsewhere, and a digest of the rest.

    ``n_passage_words`` counts the words in passages of more than 50 words that stand elsewhere too, many of which are shorter than that.
    """
    hand_over_few_rows(spark)
    documents = _table(spark, folder, "documents")
    runs = F.col("spans")
    removed = F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    rows = repeats.remove_repeats(documents, length=400).select(
        "text_id", "doc_id", "n_bytes", removed.alias("n_removed"), F.size(runs).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
    rows = rows.join(repeats.passage_words(documents, words=50), "text_id", "left").drop("text_id")
    return rows.withColumn("n_passage_words", F.coalesce("n_words", F.lit(0))).drop("n_words")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, rendered once from the side of each participant."""
    return perspectives.rotate(_table(spark, folder, "conversations"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that stand, equal or nearly so, earlier in the corpus."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents")).select("doc_id", F.col("kept_text").alias("text"), "n_dropped")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by a checksum of the id, is kept out of the fit."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stems = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score_texts(documents, stems).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    return exact_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_templates.scan(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens that keep the mixture of sources."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary_path(), length=2048, end_id=1, with_ids=False)


def fingerprint_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited version and how they compare."""
    return simhash.edit_robustness(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), vocabulary_path())


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the terms they share."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a quarter of them, chosen by a checksum of the id, is kept out of the fit."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_tagger.fit(documents.where(~held_out))
    return language_tagger.main_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), vocabulary_path(), piece_model)
