"""Detect benchmark questions in a corpus, even if their numbers, names or units were changed.

Texts are normalized to *templates*: case and punctuation are removed, and each number, name, unit
and pronoun becomes a typed placeholder, or *slot*. Template windows of documents and benchmark
items are joined by hash, and the windows that match at the same offset form an alignment. If parts
of the item are mostly slots, its whole template is then compared at that offset. An alignment is a
leak if it is long enough and its slots are consistent: each value in the item maps to one value in
the document, and distinct names stay distinct. A value may span several words on either side, as
when "Tom" becomes "Mary Ann" or "25" becomes "twenty-five". Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from salesmart.llm import slot_words
from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    let,
    text_or_empty,
    window_starts,
    join_document_results,
    exclude_documents,
)
from salesmart.operators.frames import alias_columns, union_all
from salesmart.sources.scratch import ScratchTables, materialize

# Scripts without spaces between words, as ranges, which are cheaper to test than script names.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}"  # Thai, Lao, Tibetan, Myanmar and Khmer
    r"\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}"  # Tai and Balinese
    r"\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}"  # Javanese, and additional Myanmar and Tai blocks
    r"\x{2E80}-\x{312F}\x{3190}-\x{A4CF}"  # Han, kana and Yi
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"  # Rarer forms of Han and kana
)
# ASCII letters are matched first only as a fast path.
_WORD_PATTERN = rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++"
# Matches a word, a number, or a single letter with its combining marks.
_TOKEN_PATTERN = _WORD_PATTERN + r"|[0-9](?:[0-9]|[.,](?=[0-9]))*+|\p{L}\p{M}*+"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_PRONOUN = "<pronoun>"
_ITEM_VARIANT_KEY = ["spelling", "reading"]

# A window with fewer non-slot words, as in a numeric table, is only joined on an exact match.
_MIN_FIXED_WORDS = 3
# Approximate number of window hashes looked up per corpus scan, which limits the broadcast size.
_HASHES_PER_PASS = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_match: int = 13
) -> DataFrame:
    """Flag the documents that share a passage with a ``benchmark`` item (``item_id``, ``text``).

    Matching windows of ``window`` tokens must cover ``min_match`` tokens of the item, or all of a
    shorter one. Adds ``contaminated``, the sorted ``item_ids``, ``n_matched_tokens`` of the longest
    match, and ``reparameterized``, which is true if every match has a changed slot.

    An item shorter than a window must match in full with unchanged values, so a one-word item flags
    every document containing that word. In scripts without spaces, each character is a token.
    Documents and items without tokens match nothing. An item with a null id flags documents but is
    omitted from ``item_ids``, and a duplicate item is listed once. See ``corpus`` for other edge
    cases.
    """

    def build_fields(leak: Column) -> Column:
        fields = {
            "contaminated": leak.isNotNull(),
            "item_ids": coalesce(leak["item_ids"], array()),
            "n_matched_tokens": zeroifnull(leak["n_matched_tokens"]),
            "reparameterized": coalesce(leak["reparameterized"], lit(False)),
        }
        return struct(*alias_columns(fields))

    return join_document_results(
        docs, _find_leaks(docs, benchmark, window, min_match), build_fields
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_match: int = 13
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    return exclude_documents(docs, _find_leaks(docs, benchmark, window, min_match))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int, min_match: int
) -> DataFrame:
    # Names cannot be detected in a lowercased copy, so also match each item in lowercase.
    case_variant = explode(array(text_or_empty(), lower(text_or_empty()))).alias("text")
    items = benchmark.select("item_id", case_variant).distinct()
    item_key = [col("item_id"), xxhash64("text").alias("spelling")]
    with ScratchTables() as scratch:
        items = scratch.store(_build_templates(items, item_key, reread=lit(True)))
        # An item with fewer word-level tokens than a window becomes a single, narrower window.
        is_short = (col("reading") == 0) & size("values").between(1, window)
        spans = _window_spans(when(is_short, size("values")).otherwise(window))
        item_windows = _extract_windows(
            items, concat(spans, _extended_window_spans(window)), window
        )
        item_windows = scratch.store(
            item_windows.withColumn("hash", _window_join_key("values"))
        )
        widths = {
            row.width for row in item_windows.select("width").distinct().collect()
        }
        spans = concat(
            _window_spans(window),
            *(_window_spans(width) for width in widths if width < window),
        )
        if any(width > window for width in widths):
            spans = concat(spans, _extended_window_spans(window))
        doc_aliases = [
            "reading AS doc_reading",
            "start AS doc_start",
            "values AS found",
        ]
        doc_windows = _extract_windows(
            _build_templates(docs, document_key(), _has_long_value()), spans, window
        )
        doc_windows = doc_windows.selectExpr(
            *DOCUMENT_KEY, "shape", "template", *doc_aliases
        )
        hits = _prefilter_by_hash(doc_windows, item_windows, scratch)
        alignments = _alignments(hits, item_windows)
        # Only slot-heavy items need extending; for the rest, the join found every template match.
        slot_heavy = item_windows.where((col("width") == window) & _is_mostly_slots())
        if not slot_heavy.isEmpty():
            items = items.join(slot_heavy, _ITEM_VARIANT_KEY, "left_semi")
            alignments = scratch.store(alignments)
            passages = _extract_aligned_passages(
                docs,
                alignments.join(slot_heavy, _ITEM_VARIANT_KEY, "left_semi"),
                scratch,
            )
            alignments = _extend_alignments(
                alignments, passages, items, window, min_match
            )
        return materialize(_judge(alignments, min_match))


def _placeholder(token: Column, lowered: Column) -> Column:
    is_name = (
        (token != lowered)
        & (token != upper(token))
        & ~lowered.isin(slot_words.SENTENCE_STARTERS)
    )
    slot_type = (
        when(lowered.isin(slot_words.NUMBERS), _NUMBER)
        .when(lowered.isin(slot_words.UNITS), _UNIT)
        .otherwise(_PRONOUN)
    )
    return (
        when(
            lowered.isin(*slot_words.NUMBERS, *slot_words.UNITS, *slot_words.PRONOUNS),
            slot_type,
        )
        .when(
            token < ":", _NUMBER
        )  # Digits sort before this character, and letters after it.
        .when(is_name, _NAME)
        .otherwise(lowered)
    )


def _has_long_value() -> Column:
    """Check for adjacent slots of the same type. Without them, both tokenizations are equal."""
    pattern = "|".join(2 * kind for kind in (_NUMBER, _NAME, _UNIT, _PRONOUN))
    return let(
        concat_ws("", "template"),
        lambda text: text.contains("><") & text.rlike(pattern),
    )


def _tokenize_variants(reread: Column) -> Column:
    """Return the word-level variant and, if ``reread``, one merging adjacent same-type slots."""
    template = col("template")
    values = col("values")
    by_word = struct(template, values)

    def is_token_boundary(i: Column) -> Column:
        kind = get(template, i)
        continues_run = kind.startswith("<") & kind.eqNullSafe(get(template, i - 1))
        return (i == size(template)) | ~continues_run

    def merge_values(start: Column, end: Column) -> Column:
        words = concat_ws(" ", F.slice(values, start + 1, end - start))
        return when(end - start > 1, words).otherwise(values[start])

    def build_variants(bounds: Column) -> Column:
        n_tokens = size(bounds) - 1
        starts, ends = (F.slice(bounds, start, n_tokens) for start in (1, 2))
        by_run = struct(
            transform(starts, lambda start: template[start]).alias("template"),
            zip_with(starts, ends, merge_values).alias("values"),
        )
        has_runs = n_tokens < size(template)
        return when(has_runs, array(by_word, by_run)).otherwise(array(by_word))

    variants = let(
        F.filter(sequence(lit(0), size(template)), is_token_boundary), build_variants
    )
    return when(reread, variants).otherwise(array(by_word))


def _build_templates(rows: DataFrame, key: list[Column], reread: Column) -> DataFrame:
    """Return ``template`` and ``values`` for each text's tokenization variants (``reading``)."""
    tokens = regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)
    return (
        rows.select(*key, tokens.alias("tokens"))
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "values", _placeholder))
        .select("*", posexplode(_tokenize_variants(reread)).alias("reading", "read"))
        .drop("tokens", "template", "values")
        .select("*", "read.*")
        .drop("read")
    )


def _window_spans(width: Column | int) -> Column:
    """Return the window positions as an array of (``width``, ``starts``) structs."""
    starts = window_starts(col("values"), width)
    return array(struct(lit(width).alias("width"), starts.alias("starts")))


def _extended_window_spans(window: int) -> Column:
    """Like ``_window_spans``, for spans that must exceed ``window`` to hold enough fixed words."""
    template = col("template")

    def build_spans(positions: Column) -> Column:
        def build_span(first: Column, last: Column) -> Column:
            return struct(
                (last - first + 1).alias("width"), array(first).alias("starts")
            )

        ends = F.slice(positions, _MIN_FIXED_WORDS, size(positions))
        return F.filter(
            zip_with(positions, ends, build_span), lambda span: span["width"] > window
        )

    fixed_positions = F.filter(
        window_starts(template, 1), lambda i: ~template[i - 1].startswith("<")
    )
    # Such a span's slots fill the few gaps between its fixed words, so some must be consecutive.
    min_run_length = -(-(window + 1 - _MIN_FIXED_WORDS) // (_MIN_FIXED_WORDS - 1))
    has_run = concat_ws("", template).rlike("<[a-z]++>" * min_run_length)
    return when(has_run, let(fixed_positions, build_spans)).otherwise(array())


def _extract_windows(texts: DataFrame, spans: Column, window: int) -> DataFrame:
    """Return each window's ``start``, ``width``, ``values``, ``template`` and its hash, ``shape``.

    A window narrower than ``window`` has no slots: its values are used as its template.
    """
    # Putting the spans in their own column lets them be exploded without copying the text for each.
    windows = texts.withColumn("spans", spans).select("*", inline_outer("spans"))
    windows = windows.withColumn("start", explode("starts")).drop("spans", "starts")
    template = when(col("width") < window, col("values")).otherwise(col("template"))
    arrays = {"values": col("values"), "template": template}
    slices = {
        name: F.slice(tokens, "start", "width") for name, tokens in arrays.items()
    }
    windows = windows.withColumns({"n_tokens": size("values"), **slices})
    return windows.withColumn("shape", xxhash64("template"))


def _is_mostly_slots() -> Column:
    n_fixed_words = size("template") - regexp_count(concat_ws("", "template"), lit("<"))
    return n_fixed_words < _MIN_FIXED_WORDS


def _window_join_key(values: str) -> Column:
    """Hash a window's ``shape``, including its values if the window is mostly slots.

    Without the values, all numeric tables and lists of names would collide on a hot join key.
    """
    return xxhash64("shape", when(_is_mostly_slots(), col(values)))


def _prefilter_by_hash(
    doc_windows: DataFrame, item_windows: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Filter document windows during the corpus scan, so that only matches are shuffled."""

    def filter_by_hashes(hashes: DataFrame) -> DataFrame:
        # Filter on shape first: it is cheaper to compute and rules out nearly all windows.
        candidates = doc_windows.join(broadcast(hashes), "shape", "left_semi")
        candidates = candidates.withColumn("hash", _window_join_key("found")).drop(
            "shape", "template"
        )
        return scratch.store(candidates.join(broadcast(hashes), "hash", "left_semi"))

    item_hashes = item_windows.select("shape", "hash").distinct()
    n_passes = item_hashes.count() // _HASHES_PER_PASS + 1
    # Materialize each bucket, or Spark pushes its filter to the corpus and hashes every window.
    buckets = (
        scratch.store(item_hashes.where(pmod("hash", n_passes) == i))
        for i in range(n_passes)
    )
    return union_all(map(filter_by_hashes, buckets))


def _alignments(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the aligned ``tokens`` per document, item and offset, at most one per item token."""

    def align_token(kind: Column, i: Column) -> Column:
        fields = {
            "position": col("start") + i,
            "kind": kind,
            "expected": col("values")[i],
            "found": col("found")[i],
        }
        return struct(*alias_columns(fields))

    shift = (col("doc_start") - col("start")).alias("shift")
    return (
        hits.join(item_windows, "hash")
        .withColumn("token", explode(transform("template", align_token)))
        .groupBy(
            *DOCUMENT_KEY,
            "doc_reading",
            "item_id",
            "spelling",
            "reading",
            "n_tokens",
            shift,
        )
        .agg(collect_set("token").alias("tokens"))
    )


def _extend_alignments(
    alignments: DataFrame,
    passages: DataFrame,
    items: DataFrame,
    window: int,
    min_match: int,
) -> DataFrame:
    """Extend the alignments for ``items`` to cover all windows with matching templates.

    An alignment is extended only if the result is a leak, so extra slots cannot mask a leak.
    """
    template = col("template")
    values = col("values")

    def templates_match(start: Column) -> Column:
        return F.slice(template, start, window) == F.slice(
            "doc_template", start, window
        )

    def align_token(position: Column) -> Column:
        fields = {
            "position": position,
            "kind": template[position - 1],
            "expected": values[position - 1],
            "found": col("doc_values")[position - 1],
        }
        return struct(*alias_columns(fields))

    def extend_if_leak(tokens: Column) -> Column:
        return when(_is_leak(tokens, min_match), tokens).otherwise(col("tokens"))

    starts = F.filter(window_starts(template, window), templates_match)
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + window - 1))
    )
    items = items.select(*_ITEM_VARIANT_KEY, "template", "values").distinct()
    extended = (
        alignments.join(passages, [*DOCUMENT_KEY, "doc_reading", "shift", "n_tokens"])
        .join(items, _ITEM_VARIANT_KEY)
        .withColumn(
            "tokens",
            let(transform(array_distinct(positions), align_token), extend_if_leak),
        )
    )
    unchanged = alignments.join(items, _ITEM_VARIANT_KEY, "left_anti")
    return extended.select(*alignments.columns).unionByName(unchanged)


def _extract_aligned_passages(
    docs: DataFrame, alignments: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the ``doc_template`` and ``doc_values`` slices aligned to each item's first token."""

    def slice_passage(name: str) -> Column:
        shift = col("shift")
        padding = greatest(-shift, lit(0))
        overlap = F.slice(name, shift + padding + 1, col("n_tokens") - padding)
        return concat(array_repeat(lit(""), padding), overlap).alias(f"doc_{name}")

    span_columns = ["doc_reading", "shift", "n_tokens"]
    spans = alignments.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct(*span_columns)).alias("places")
    )
    texts = docs.select(*document_key(), "text").join(
        scratch.store(spans), DOCUMENT_KEY
    )
    key = [col(name) for name in spans.columns]
    return (
        _build_templates(texts, key, _has_long_value())
        .select("*", inline("places"))
        .where(col("reading") == col("doc_reading"))
        .select(
            *DOCUMENT_KEY,
            *span_columns,
            slice_passage("template"),
            slice_passage("values"),
        )
        .distinct()
    )


def _judge(alignments: DataFrame, min_match: int) -> DataFrame:
    """Aggregate the alignments that are leaks into one row per contaminated document."""
    n_matched = size("tokens")
    n_unchanged = size(
        F.filter("tokens", lambda token: token["expected"] == token["found"])
    )
    leaks = alignments.where(_is_leak(col("tokens"), min_match))
    return leaks.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(n_matched).cast("long").alias("n_matched_tokens"),
        bool_and(n_unchanged < n_matched).alias("reparameterized"),
    )


def _is_leak(tokens: Column, min_match: int) -> Column:
    """Check whether an alignment is long enough and has consistent slots or a verbatim run."""

    def maps_uniquely(side: str, *kinds: str) -> Column:
        slots = F.filter(tokens, lambda token: token["kind"].isin(*kinds))
        pairs = transform(
            slots, lambda slot: concat_ws("=", slot["expected"], slot["found"])
        )
        return size(array_distinct(pairs)) == size(array_distinct(slots[side]))

    is_consistent = maps_uniquely("expected", _NUMBER, _NAME, _UNIT) & maps_uniquely(
        "found", _NAME
    )
    min_tokens = least("n_tokens", lit(min_match))
    return (size(tokens) >= min_tokens) & (
        is_consistent | _has_verbatim_run(tokens, min_tokens)
    )


def _has_verbatim_run(tokens: Column, length: Column) -> Column:
    """Check for ``length`` consecutive unchanged tokens, a leak regardless of the other slots."""
    unchanged = F.filter(tokens, lambda token: token["expected"] == token["found"])

    def has_run(positions: Column) -> Column:
        spans = transform(
            positions, lambda first, i: get(positions, i + length - 1) - first
        )
        return array_contains(spans, length - 1)

    return exists(array(sort_array(unchanged["position"])), has_run)
