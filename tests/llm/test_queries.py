"""Tests for the predefined corpus queries on the sample tables."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from salesmart.llm import queries, tables
from tests.conftest import sample_tables
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize("query", [queries.suffix_array_dedup, queries.substring_dedup])
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(spark, query, sample_tables("sf0.001"), tables=["documents"])


def test_token_files_match_tokenizer_output(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tables.tokenizer_path(tables.WORD_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_id_files(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_classifier, "quality", 0.97),
        (queries.toxicity_classifier, "toxic", 0.85),
    ],
)
def test_classifier_meets_recall_and_accuracy_on_held_out_documents(
    spark, large_sample_dir, query, label, least_recall
):
    true_labels = column(large_sample_dir, "labels", label)
    rows = query(spark, large_sample_dir).where("held_out").collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    )
    assert (
        min(confusion[c, c] / (confusion[c, 0] + confusion[c, 1]) for c in (0, 1))
        >= least_recall
    )
    assert (confusion[0, 0] + confusion[1, 1]) / confusion.total() >= 0.98


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (queries.quality_classifier, tables.QUALITY),
        (queries.toxicity_classifier, tables.TOXIC),
    ],
)
def test_classifier_ignores_held_out_labels_language_and_source(
    spark, tmp_path, query, labels
):
    baseline_dir = sample_tables("sf0.001")
    flipped_label = F.abs(col(labels.column) - labels.held_out().cast("int"))
    flipped_df = spark.read.parquet(f"{baseline_dir}/labels.parquet").withColumn(
        labels.column, flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = tables.documents(spark, baseline_dir).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_rows(query(spark, baseline_dir))
    )


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample_dir
):
    true_labels = column(sample_dir, "labels", "quality")
    rows = queries.quality_rules(spark, sample_dir).where("NOT base_failed").collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.kept) for row in rows if row.doc_id in true_labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_contamination_flag_matches_benchmark_ngram_overlap(spark, sample_dir, texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column(sample_dir, "benchmark", "text").values())
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    result = queries.benchmark_decontamination(spark, sample_dir)
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)


def test_exact_duplicates_share_fingerprint_and_component(spark, sample_dir, texts):
    rows = queries.simhash_near_dedup(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r[2] <= r.doc_id for r in rows
    )
    assert len({(texts[doc_id], *rest) for doc_id, *rest in rows}) == len(
        set(texts.values())
    )


def test_sampled_segmentations_round_trip_for_all_documents(spark, sample_dir, texts):
    sampled_df = queries.sentencepiece_sampling(spark, sample_dir)
    assert sampled_df.where("round_trip").count() == len(texts)


def test_license_scan_detects_all_notices(spark, sample_dir, texts):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        i: {name for name in markers if markers[name] in text}
        for i, text in texts.items()
    }
    rows = queries.license_scan(spark, sample_dir).collect()
    assert {row.doc_id: set(row.licenses) for row in rows} == expected
