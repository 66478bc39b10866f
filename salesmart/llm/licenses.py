"""Detect license statements by comparing word bigram sets to templates using Dice similarity.

A statement is usually a small part of a document, so each *passage* is compared separately: every
line, paragraph and sentence, every sliding window with as many sentences as a template, and the
full text. Two sets can only reach a Dice coefficient of t if their overlap is at least t / (2 - t)
of each. This bound prunes most templates per document, and most of the rest by passage size alone.

Uses only built-in Spark functions, in a single scan with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    arrays_overlap,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from salesmart.llm.corpus import let, text_or_empty, window_starts, with_struct_fields
from salesmart.llm.license_templates import TEMPLATES
from salesmart.operators.frames import alias_columns

# Equivalent spellings and phrases, mapped to a canonical form before matching.
_PHRASE_NORMALIZATIONS = {
    "licenc": "licens",
    "released under": "licensed under",
    "distributed under": "licensed under",
    "available under": "licensed under",
}
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"[.!?:]\s+"

_TEMPLATE_ARRAY_TYPE = "array<struct<license: string, sentences: int, bigrams: array<string>, part_of: array<string>>>"
_ROUNDING_TOLERANCE = 1e-9
# Minimum size ratio for one template to count as part of another. A full license text contains
# the bigrams of many short notices by chance.
_MIN_PART = 0.1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the licenses detected in each document. ``templates`` holds (identifier, text) pairs.

    Each passage matches its most similar template if the Dice coefficient is at least ``min_dice``.
    ``licenses`` lists the distinct licenses found, best match first; ``license`` and ``dice``
    describe the best match. Ties are broken by longest template, then by ascending identifier. A
    match is dropped if its template is a subset of another matched license's template, as with
    BSD-2-Clause and BSD-3-Clause. If nothing matches, as with null or empty text, ``licenses`` is
    empty and the other two columns are null. See ``corpus`` for other edge cases.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    normalized = _normalize_templates(docs.sparkSession, templates)
    all_templates = from_json(lit(json.dumps(normalized)), _TEMPLATE_ARRAY_TYPE)
    vocabulary = sorted(
        {bigram for template in normalized for bigram in template["bigrams"]}
    )
    min_overlap_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE

    def filter_candidates(
        bigrams: Column, candidates: Column = all_templates
    ) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_overlap_ratio * F.size(template["bigrams"])
            return (F.size(bigrams) >= min_overlap) & (
                _intersection_size(template["bigrams"], bigrams) >= min_overlap
            )

        return F.filter(candidates, has_min_overlap)

    def find_best_match(candidates: Column, bigrams: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return least(*sizes) >= min_overlap_ratio * greatest(*sizes)

        def score_template(template: Column) -> Column:
            size = F.size(template["bigrams"])
            dice = (
                2
                * _intersection_size(template["bigrams"], bigrams)
                / (size + F.size(bigrams))
            )
            sort_key = {
                "minus_dice": -dice,
                "minus_size": -size,
                "license": template["license"],
            }
            return struct(
                *alias_columns(sort_key), template["part_of"].alias("part_of")
            )

        return array_min(
            transform(F.filter(candidates, has_similar_size), score_template)
        )

    def find_matches(candidates: Column) -> Column:
        def match_passage(text: Column) -> Column:
            return let(
                array_distinct(_extract_bigrams(text)),
                lambda b: find_best_match(candidates, b),
            )

        def may_match(text: Column) -> Column:
            return (
                F.size(
                    let(
                        _extract_bigrams(text),
                        lambda b: filter_candidates(b, candidates),
                    )
                )
                > 0
            )

        window_sizes = array_distinct(candidates["sentences"])
        best_matches = _compare_passages(
            text_or_empty(), window_sizes, match_passage, may_match
        )
        best_matches = when(F.size(candidates) > 0, best_matches).otherwise(array())
        return sort_array(
            F.filter(best_matches, lambda match: -match["minus_dice"] >= min_dice)
        )

    def drop_subset_matches(matches: Column) -> Column:
        return let(
            array_distinct(matches["license"]),
            lambda ids: F.filter(
                matches, lambda match: ~arrays_overlap(match["part_of"], ids)
            ),
        )

    def summarize_matches(matches: Column) -> Column:
        fields = {
            "license": get(matches, 0)["license"],
            "dice": -get(matches, 0)["minus_dice"],
            "licenses": array_distinct(matches["license"]),
        }
        return struct(*alias_columns(fields))

    known_bigrams = array_distinct(
        F.filter(
            _extract_bigrams(text_or_empty()), lambda bigram: bigram.isin(vocabulary)
        )
    )
    return with_struct_fields(
        docs,
        reduce(
            let,
            [filter_candidates, find_matches, drop_subset_matches, summarize_matches],
            known_bigrams,
        ),
    )


def _normalize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Normalize the templates with the same Spark expressions used for the documents."""
    schema = pa.schema({"license": pa.string(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in templates], schema
    )
    # Sentence windows omit section numbers, so also include a variant of each template without them.
    variants = text_or_empty(), concat_ws(". ", _split_sentences(text_or_empty()))
    bigram_sets = array_distinct(
        array(*(array_distinct(_extract_bigrams(variant)) for variant in variants))
    )
    templates_df = spark.createDataFrame(table).select(
        "license",
        F.size(_split_sentences(text_or_empty())).alias("sentences"),
        explode(bigram_sets).alias("bigrams"),
    )
    non_empty = [
        (row, set(row.bigrams)) for row in templates_df.collect() if row.bigrams
    ]

    def find_superset_licenses(license_id: str, bigrams: set[str]) -> list[str]:
        supersets = (
            row
            for row, other in non_empty
            if bigrams < other and len(bigrams) >= _MIN_PART * len(other)
        )
        return sorted({row.license for row in supersets} - {license_id})

    return [
        row.asDict() | {"part_of": find_superset_licenses(row.license, bigrams)}
        for row, bigrams in non_empty
    ]


def _extract_bigrams(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _PHRASE_NORMALIZATIONS.items():
        text = replace(text, lit(variant), lit(canonical))

    def to_bigrams(words: Column) -> Column:
        return transform(
            window_starts(words, 2), lambda i: concat(words[i - 1], lit(" "), words[i])
        )

    return let(array_remove(split(text, _NON_WORD_PATTERN), ""), to_bigrams)


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(array_intersect(left, right))


def _split_sentences(text: Column) -> Column:
    """Split on sentence ends and paragraph breaks, dropping segments that contain no letters."""
    segments = split(text, f"{_SENTENCE_END_PATTERN}|{_PARAGRAPH_BREAK_PATTERN}")
    return F.filter(segments, lambda segment: segment.rlike(r"\p{L}"))


def _compare_passages(
    text: Column,
    window_sizes: Column,
    compare: Callable[[Column], Column],
    may_match: Callable[[Column], Column],
) -> Column:
    """Apply ``compare`` to each passage, skipping windows in blocks that fail ``may_match``.

    A sentence window can be as long as a full license, so each is built only when it is compared.
    """

    def compare_all(sentences: Column) -> Column:
        def join_sentences(start: Column, size: Column) -> Column:
            return concat_ws(". ", F.slice(sentences, start, size))

        def compare_windows(size: Column) -> Column:
            last_start = F.size(sentences) - size + 1

            def compare_block(block_start: Column) -> Column:
                starts = sequence(
                    block_start, least(block_start + size - 1, last_start)
                )
                return transform(
                    starts, lambda start: compare(join_sentences(start, size))
                )

            block_starts = sequence(lit(1), last_start, size)
            block_starts = F.filter(
                block_starts,
                lambda start: may_match(join_sentences(start, 2 * size - 1)),
            )
            return flatten(transform(block_starts, compare_block))

        splits = (
            split(text, sep)
            for sep in (_PARAGRAPH_BREAK_PATTERN, "\n", f"{_SENTENCE_END_PATTERN}|\n")
        )
        single_sentences = when(array_contains(window_sizes, 1), sentences).otherwise(
            array()
        )
        passages = array_distinct(concat(array(text), *splits, single_sentences))
        sizes = F.filter(window_sizes, lambda size: size.between(2, F.size(sentences)))
        return concat(
            transform(passages, compare), flatten(transform(sizes, compare_windows))
        )

    return let(_split_sentences(text), compare_all)
