"""Reject documents that are outliers within their language and source.

Fixed thresholds only suit one kind of text: German has longer words than English, and code has more
symbols than news. Instead, quartiles are estimated per language and source, using quantile sketches
that each task builds and Spark merges. A document is kept if all of its ratios fall within Tukey's
fences around those quartiles. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    let,
    temp_column_name,
    text_or_empty,
    window_starts,
    with_struct_fields,
    join_document_results,
)
from salesmart.operators.frames import alias_columns
from salesmart.sources.scratch import materialize

_GROUP_COLUMNS = ["lang", "source"]
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPEAT_WINDOW = 3
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of two counts. Flags high values, and low ones if ``both_ways``.

    ``min_spread`` is a lower bound on the interquartile range. Without it, a single symbol would
    cause a document to be rejected in a group where most documents have none.
    """

    count: str
    per: str
    min_spread: float
    both_ways: bool = False

    def ratio(self) -> Column:
        return try_divide(self.count, self.per)


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.4, both_ways=True),
    "symbols": QualityRule("n_symbols", "word_chars", 0.005),
    "capitals": QualityRule("n_capitals", "word_chars", 0.03),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.1),
}


def apply_quality_rules(
    docs: DataFrame, fence: float = 3.0, prior: float = 50.0
) -> DataFrame:
    """Add the ``text_counts`` fields plus ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` flags documents with fewer than 50 words or more than half their words repeated.
    These documents, including null and empty ones, are never kept and do not affect the thresholds.
    A null language or source forms its own group, thresholds are inclusive, and duplicate rows are
    each counted. See ``corpus`` for other edge cases and ``quality_thresholds`` for the parameters.
    """
    counts_df = materialize(
        docs.select(*document_key(), *_GROUP_COLUMNS, text_counts().alias("counts"))
    )
    thresholds_df = quality_thresholds(
        counts_df.select(*_GROUP_COLUMNS, "counts.*"), fence, prior
    )
    deduplicated_df = counts_df.drop(*_GROUP_COLUMNS).dropDuplicates(DOCUMENT_KEY)
    joined_df = join_document_results(
        docs, deduplicated_df, lambda result: result["counts"]
    )
    return judge(joined_df, materialize(thresholds_df))


def text_counts() -> Column:
    """Return a struct of counts for the full ``text``, splitting words on ASCII whitespace.

    ``word_chars`` counts code points, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts
    duplicates of an earlier line, and ``n_repeat_words`` counts words in a repeated trigram.
    """
    text = text_or_empty()
    all_words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def quality_thresholds(
    counts_df: DataFrame, fence: float = 3.0, prior: float = 50.0
) -> DataFrame:
    """Compute each rule's ``low`` and ``high`` thresholds per ``lang`` and ``source``.

    Thresholds lie ``fence`` interquartile ranges beyond the quartiles. Each source's quartiles are
    smoothed toward those of its language, which are weighted as ``prior`` documents. This stops a
    small group of bad documents from determining its own thresholds.
    """
    valid_df = counts_df.where(~_fails_base_rules())
    sketches = {
        name: percentile_approx(rule.ratio(), [0.25, 0.75], _SKETCH_ACCURACY)
        for name, rule in RULES.items()
    }
    quartiles = struct(*alias_columns(sketches))
    sources_df = valid_df.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("n"), quartiles.alias("own")
    )
    languages_df = valid_df.groupBy(col("lang").alias("language")).agg(
        quartiles.alias("usual")
    )

    def compute_bounds(name: str, rule: QualityRule) -> Column:
        weight = col("n") / (col("n") + prior)
        q1, q3 = (
            weight * col("own")[name][i] + (1 - weight) * col("usual")[name][i]
            for i in (0, 1)
        )
        margin = fence * greatest(q3 - q1, lit(rule.min_spread))
        low = q1 - margin if rule.both_ways else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    joined_df = sources_df.join(languages_df, col("lang").eqNullSafe(col("language")))
    return joined_df.select(
        *_GROUP_COLUMNS, *(compute_bounds(name, rule) for name, rule in RULES.items())
    )


def judge(counts_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Check counts against thresholds and add ``base_failed``, ``broken_rules`` and ``kept``.

    ``broken_rules`` is empty for documents whose group has no thresholds.
    """
    temp_name = temp_column_name()
    bounds = col(temp_name)
    join_condition = [
        col(column).eqNullSafe(bounds[column]) for column in _GROUP_COLUMNS
    ]
    joined_df = counts_df.join(
        thresholds_df.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    violations = [
        when(
            ~rule.ratio().between(bounds[rule_name]["low"], bounds[rule_name]["high"]),
            rule_name,
        )
        for rule_name, rule in RULES.items()
    ]
    broken_rules = array_compact(array(*violations))
    is_valid = ~_fails_base_rules() & (size(broken_rules) == 0)
    fields = {
        "base_failed": _fails_base_rules(),
        "broken_rules": broken_rules,
        "kept": is_valid,
    }
    return with_struct_fields(joined_df, struct(*alias_columns(fields))).drop(temp_name)


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash narrows the n-grams to a few candidates, which are confirmed by sorting by text.
    """

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(
            *(element_at(words, start + i) for i in range(_REPEAT_WINDOW))
        )
        return shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
        return struct(ngram.alias("text"), start.alias("start"))

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + i for i in range(_REPEAT_WINDOW)))

    packed_hashes = transform(window_starts(words, _REPEAT_WINDOW), pack_hash_and_start)
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
