"""Contract tests for how every operator handles empty input and pass-through columns."""

import pytest
from pyspark.sql.functions import col, concat, lit, unhex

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
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import capture_executed_plans, collect_rows


def make_classifier_operator(fit):
    return lambda docs: fit(docs, docs.withColumn("label", col("doc_id") % 2)).score(
        docs
    )


# Maps each operator name to its function and the columns it adds.
OPERATORS = {
    "suffix": (remove_repeated_bytes, "n_bytes n_removed removed_spans kept_bytes"),
    "substring": (remove_repeated_words, "n_words n_removed removed_spans kept_text"),
    "simhash": (group_near_duplicates, "fingerprint component_id"),
    "quality": (make_classifier_operator(fit_quality_model), "score predicted"),
    "toxicity": (make_classifier_operator(fit_toxicity_model), "score predicted"),
    "licenses": (scan_licenses, "license dice licenses"),
    "rules": (
        apply_quality_rules,
        "n_words word_chars n_symbols n_capitals n_lines n_dup_lines n_repeat_words "
        "base_failed broken_rules kept",
    ),
    "leaks": (
        lambda docs: find_contamination(
            docs, docs.withColumn("item_id", col("doc_id"))
        ),
        "contaminated item_ids n_matched_tokens reparameterized",
    ),
    "pieces": (
        lambda docs: sample_segmentations(
            docs, tables.tokenizer_path(tables.PIECE_MODEL)
        ),
        "segmentations log_probabilities inclusion_scores round_trip",
    ),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Two documents with the same text and an all-null row, plus conflicting columns.

    The text deliberately ends in invalid UTF-8 bytes.
    """
    docs = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))], partitions=1
    )
    docs = docs.withColumn("text", concat("text", unhex(lit("FFC3")).cast("string")))
    docs = docs.unionByName(spark.range(1).select(), allowMissingColumns=True)
    return with_conflicting_columns(docs)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_expected_columns_and_no_rows(spark, name):
    (operator, added_cols), docs = OPERATORS[name], documents(spark, [])
    result = operator(docs)
    assert (
        result.columns == docs.columns + added_cols.split()
        and collect_rows(result) == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_pass_through_columns_with_conflicting_names(crowded, name):
    operator, added_cols = OPERATORS[name]
    result = operator(crowded)
    assert sorted(result.columns) == sorted({*crowded.columns, *added_cols.split()})
    expected = dict.fromkeys(
        set(CONFLICTING_COLUMN_NAMES) - set(added_cols.split()), "mine"
    )
    actual = [
        {k: v for k, v in r.asDict().items() if v == "mine"} for r in result.collect()
    ]
    assert actual == [expected] * 3


@pytest.mark.parametrize("rows", [0, 3])
def test_token_files_handle_empty_input_and_conflicting_columns(
    spark, crowded, tmp_path, rows
):
    encoding = EncodingConfig(
        tables.tokenizer_path(tables.WORD_TOKENIZER), 1, word_by_word=True
    )
    write_token_files(crowded.limit(rows), str(tmp_path), encoding)
    assert read_token_files(spark, str(tmp_path)).count() == rows


@pytest.mark.parametrize("name", ["rules", "leaks", "licenses"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, crowded, name):
    plans = capture_executed_plans(spark, lambda: OPERATORS[name][0](crowded))
    assert not any(
        node in plans for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
