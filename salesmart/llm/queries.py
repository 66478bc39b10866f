"""Run the corpus operators with their standard settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, format_string, length, sha2, size

from salesmart.llm import tables
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.quality_classifier import fit_quality_model
from salesmart.llm.quality_rules import apply_quality_rules
from salesmart.llm.segmentation import sample_segmentations
from salesmart.llm.simhash import group_near_duplicates
from salesmart.llm.substring_dedup import remove_repeated_words
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from salesmart.llm.token_files import (
    EncodingConfig,
    read_token_files,
    write_token_files,
)
from salesmart.llm.toxicity import fit_toxicity_model
from salesmart.sources.scratch import create_scratch_folder


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result per document."""
    return remove_repeated_bytes(
        tables.documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    encoding = EncodingConfig(
        tables.tokenizer_path(tables.WORD_TOKENIZER), end_id=1, word_by_word=True
    )
    write_token_files(tables.documents(spark, data_dir), output_dir, encoding)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    checked_df = apply_quality_rules(tables.documents(spark, data_dir))
    return checked_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = tables.documents(spark, data_dir)
    model = fit_quality_model(
        docs, tables.QUALITY.for_training(spark, data_dir), ["n_chars"]
    )
    return model.score(docs).select(
        "doc_id", tables.QUALITY.held_out(), "score", "predicted"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    docs = tables.documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "n_matched_tokens", "reparameterized"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows shared with a lower ``doc_id`` and summarize the result per document."""
    return remove_repeated_words(tables.documents(spark, data_dir), window=13).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = tables.documents(spark, data_dir)
    model = fit_toxicity_model(docs, tables.TOXIC.for_training(spark, data_dir))
    return model.score(docs).select(
        "doc_id", tables.TOXIC.held_out(), "score", "predicted"
    )


def sentencepiece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document, with scores and a round-trip check."""
    model_path = tables.tokenizer_path(tables.PIECE_MODEL)
    return sample_segmentations(tables.documents(spark, data_dir), model_path).select(
        "doc_id", "segmentations", "log_probabilities", "inclusion_scores", "round_trip"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 4.
    """
    docs = tables.documents(spark, data_dir)
    return group_near_duplicates(docs, shingle_words=4, max_distance=4).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the Dice similarity of the best match."""
    scanned_df = scan_licenses(tables.documents(spark, data_dir))
    return scanned_df.select("doc_id", "license", "dice", "licenses")
