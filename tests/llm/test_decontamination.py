"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest
from pyspark.sql.functions import lit

from salesmart.llm import decontamination
from salesmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
)
from tests.support import make_df, capture_executed_plans, collect_rows

WALK_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {5} to the harbour. "
    "How much farther does {6} walk than {7}?"
)
BENCHMARK_ITEM = WALK_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 7, "miles", "Alice", "Bob"
)
SHORT_BENCHMARK_ITEM = "Which gas do green plants give off in daylight?"
SHOP_TEMPLATE = "{0} sells {1} lamps to {2} and keeps {3} for the shop. How many lamps did {0} have?"
LONG_VALUES_ITEM = SHOP_TEMPLATE.format(
    "Ana Maria Costa", "two hundred", "Dr. Okafor", "forty-one"
)
NUMERIC_ITEM = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"
TRAIN_SPEED_TEMPLATE = (
    "A train travels at {0} for {1} hours. How far does it go in that time?"
)
MONEY_TEMPLATE = (
    "{0} has {1} {2} {3} cents. {4} spends {5} {6} {7} cents. How much is left?"
)

# Maps each case name to (passage, expected item ids, expected reparameterized flag).
CASES = {
    "verbatim": (BENCHMARK_ITEM, [1], False),
    "shouted": (BENCHMARK_ITEM.upper().replace(" ", " | "), [1], False),
    "lower case": (BENCHMARK_ITEM.lower(), [1], False),
    "first thirteen words": (" ".join(BENCHMARK_ITEM.split()[:13]), [1], False),
    "new values": (
        WALK_TEMPLATE.format("Zoë", "1,200.5", "km", "Li", "six", "km", "Zoë", "Li"),
        [1],
        True,
    ),
    "longer values": (
        WALK_TEMPLATE.format(
            "Mary Ann",
            "sixty-two",
            "km",
            "Mary Jo",
            "3 1/2",
            "km",
            "Mary Ann",
            "Mary Jo",
        ),
        [1],
        True,
    ),
    "one long name": (
        WALK_TEMPLATE.format("Bo", 3, "km", "Li Na", 4, "km", "Bo", "Li Na"),
        [1],
        True,
    ),
    "one title": (
        WALK_TEMPLATE.format("Ann", 3, "km", "Mr. Li", 4, "km", "Ann", "Mr. Li"),
        [1],
        True,
    ),
    "one long number": (
        WALK_TEMPLATE.format("Bo", 3, "km", "Li", "forty two", "km", "Bo", "Li"),
        [1],
        True,
    ),
    "one long number that holds the one-word item": (
        WALK_TEMPLATE.format("Bo", 3, "km", "Li", "forty one", "km", "Bo", "Li"),
        [1, 6],
        False,
    ),
    "long values verbatim": (LONG_VALUES_ITEM, [6, 7], False),
    "shorter values": (SHOP_TEMPLATE.format("Tom", 9, "Li", 4), [7], True),
    "other long values": (
        SHOP_TEMPLATE.format("Li Wei", 9, "Jan Van Dijk", "ten thousand"),
        [7],
        True,
    ),
    "other long values that hold the one-word item": (
        SHOP_TEMPLATE.format("Li Wei", 9, "Jan Van Dijk", "one thousand"),
        [6, 7],
        False,
    ),
    "long names mixed up": (SHOP_TEMPLATE.format("Li Wei", 9, "Li Wei", 4), [], False),
    "whole short item": (SHORT_BENCHMARK_ITEM, [2], False),
    "two items": (f"{SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}", [1, 2], False),
    "same figures": (NUMERIC_ITEM, [3], False),
    "other figures": (" ".join(map(str, [9, *range(9, 22)])), [], False),
    "first twelve words": (" ".join(BENCHMARK_ITEM.split()[:12]), [], False),
    "names mixed up": (
        WALK_TEMPLATE.format("Ann", 3, "km", "Li", 4, "km", "Eve", "Li"),
        [],
        False,
    ),
    "one name for two": (
        WALK_TEMPLATE.format("Ann", 3, "km", "Ann", 4, "km", "Ann", "Ann"),
        [],
        False,
    ),
    "units mixed up": (
        WALK_TEMPLATE.format("Ann", 3, "km", "Li", 4, "kg", "Ann", "Li"),
        [],
        False,
    ),
    "number for a name": (
        WALK_TEMPLATE.format(5, 3, "km", 6, 4, "km", 5, 6),
        [],
        False,
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, NUMERIC_ITEM),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    return make_df(spark, "item_id long, text string", [*items, (7, LONG_VALUES_ITEM)])


@pytest.fixture(scope="module")
def corpus(spark):
    passages = enumerate((passage for passage, _, _ in CASES.values()), 100)
    texts = [
        (i, f"{generate_text(i, 50)} {passage} {generate_text(-i, 50)}")
        for i, passage in passages
    ]
    return documents(spark, [*texts, *make_edge_case_texts()])


@pytest.fixture(scope="module")
def marked(corpus, benchmark):
    return find_contamination(corpus, benchmark).collect()


@pytest.mark.parametrize("doc_id, name", list(enumerate(CASES, 100)))
def test_passage_matches_expected_items(marked, doc_id, name):
    (row,) = (row for row in marked if row.doc_id == doc_id)
    assert (row.item_ids, row.reparameterized) == CASES[name][1:]
    assert row.contaminated == bool(row.item_ids)


@pytest.mark.parametrize("name", ["one long name", "one title", "one long number"])
def test_match_extends_across_multiword_value(marked, name):
    (row,) = (row for row in marked if row.doc_id == 100 + list(CASES).index(name))
    assert row.n_matched_tokens == len(BENCHMARK_ITEM.split())


def test_edge_case_rows_are_preserved_and_flagged_only_on_exact_match(marked):
    edge_case_rows = [row for row in marked if row.doc_id not in range(100, 200)]
    expected = [
        (i, True, 1) if text == "one" else (i, False, 0)
        for i, text in make_edge_case_texts()
    ]
    actual = [
        (row.doc_id, row.contaminated, row.n_matched_tokens) for row in edge_case_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_multi_pass_drop_contaminated_matches_find_contamination(
    marked, corpus, benchmark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "_HASHES_PER_PASS", 20)
    clean_docs = drop_contaminated(corpus, benchmark)
    assert clean_docs.columns == corpus.columns
    expected = [(row.doc_id,) for row in marked if not row.contaminated]
    assert sorted(collect_rows(clean_docs.select("doc_id")), key=repr) == sorted(
        expected, key=repr
    )


def test_unrelated_numeric_sequences_are_filtered_before_join(spark, monkeypatch):
    def make_sequence(start, count):
        return " ".join(map(str, range(start, start + count)))

    def spy_on_alignments(hits, item_windows):
        hit_counts.append(hits.count())
        return original_alignments(hits, item_windows)

    hit_counts = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(decontamination, "_alignments", spy_on_alignments)
    items = make_df(
        spark,
        "item_id long, text string",
        [(i, make_sequence(i * 99, 20)) for i in range(30)],
    )
    docs = documents(
        spark, [(1, make_sequence(10**6, 100_000)), (2, make_sequence(99, 20))]
    )
    contaminated_docs = find_contamination(docs, items).where("contaminated")
    assert collect_rows(contaminated_docs.select("doc_id", "item_ids")) == [(2, [1])]
    assert hit_counts == [13]


def test_item_with_null_id_matches_and_empty_benchmark_flags_nothing(spark, benchmark):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    null_id_items = make_df(
        spark, "item_id long, text string", [(None, BENCHMARK_ITEM)]
    )
    for items, expected in ((null_id_items, True), (benchmark.limit(0), False)):
        result = find_contamination(docs, items).select("contaminated", "item_ids")
        assert collect_rows(result) == [(expected, [])]


def matches(spark, items, texts):
    """Return each text's matched item indices, matched token count and reparameterized flag."""
    items = make_df(spark, "item_id long, text string", list(enumerate(items)))
    result = find_contamination(documents(spark, enumerate(texts)), items).orderBy(
        "doc_id"
    )
    return collect_rows(
        result.select("item_ids", "n_matched_tokens", "reparameterized")
    )


def test_multi_token_slots_match_with_and_without_long_value_prefilter(
    spark, monkeypatch
):
    template = (
        "The old baker hands a loaf to {0} then cuts it into thin slices for lunch."
    )
    items = [
        TRAIN_SPEED_TEMPLATE.format("60 mph", 3),
        template.format("Bob"),
        template.format("him"),
    ]
    texts = [
        TRAIN_SPEED_TEMPLATE.format("90 km/hr", 2),
        *map(template.format, ["Mary\r\nAnn", "Mary\n    Ann", "Li. Li", "her; she"]),
        generate_text(1, 200),
    ]
    actual = matches(spark, items, texts)
    assert actual == [
        ([0], 17, True),
        *[([1], 16, True)] * 3,
        ([2], 16, True),
        ([], 0, False),
    ]
    monkeypatch.setattr(decontamination, "_has_long_value", lambda: lit(True))
    assert matches(spark, items, texts) == actual


def test_slot_heavy_spans_count_towards_match(spark):
    ledger_template = "{0} has {1} euros {2} cents. He spends {3} euros {4} cents. He finds {5} euros."
    sum_template = (
        "Add up all of the numbers in row {0} below and then write down the total: {1}"
    )
    items = [
        MONEY_TEMPLATE.format("Tom", 5, "dollars", 20, "He", 2, "dollars", 15),
        ledger_template.format("Tom", 1, 2, 3, 4, 5),
        sum_template.format(10, "1 2 3 4 5 6 7 1"),
    ]
    variant = MONEY_TEMPLATE.format("Mia", 8, "euros", 40, "She", 3, "euros", 10)
    no_match = ([], 0, False)
    expected = {
        variant: ([0], 16, True),
        f"{generate_text(1, 50)} {variant} {generate_text(2, 50)}": ([0], 16, True),
        variant.replace("Mia", "Mary Ann").replace("40", "forty-one"): ([0], 16, True),
        variant.removeprefix("Mia has "): ([0], 14, True),
        variant.removesuffix(" left?"): ([0], 15, True),
        variant.replace("3 euros", "3 pesos"): no_match,
        variant.replace("40 cents", "in cash"): no_match,
        # Every window of this item has fewer than three non-slot words.
        ledger_template.format("Li", 9, 8, 7, 6, 5): ([1], 16, True),
        sum_template.format(11, "9 8 7 6 5 4 3 9"): ([2], 24, True),
        # An inconsistent final number does not invalidate the preceding match.
        sum_template.format(11, "9 8 7 6 5 4 3 2"): ([2], 21, True),
    }
    assert matches(spark, items, expected) == list(expected.values())


def test_item_shorter_than_window_requires_full_match_with_same_values(spark):
    items = ["Who wrote the novel Middlemarch?", "What is 17 times 23?", "?!"]
    no_match = ([], 0, False)
    expected = {
        f"{generate_text(1, 50)} {items[0]} {generate_text(2, 50)}": ([0], 5, False),
        items[0].title(): ([0], 5, False),
        "WHAT IS 17 TIMES 23": ([1], 5, False),
        "Who wrote the novel Emma?": no_match,
        "Who wrote the novel?": no_match,
        "What is 17 times 24?!": no_match,
    }
    assert matches(spark, items, expected) == list(expected.values())


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    chinese = "小明有{0}个苹果，他给了妹妹{1}个，请问他还剩下几个苹果？"
    japanese = "日本でいちばん高い山の名前は何ですか"
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    expected = {
        f"今天的题目是{chinese.format(5, 2)}答案如下": ([0], 24, False),
        chinese.format(12, 7): ([0], 24, True),
        f"Quizつぎの問題{japanese}答えは下にあります": ([1], 18, False),
        f"คำถาม{thai}ตอบ": ([2], 26, False),
        "小明今天没有去学校，他在家里看了一整天的书。": ([], 0, False),
    }
    items = [chinese.format(5, 2), japanese, thai]
    assert matches(spark, items, expected) == list(expected.values())


def test_values_are_hashed_only_after_template_match(spark, benchmark):
    docs = documents(spark, [(1, BENCHMARK_ITEM), (2, generate_text(1, 50))])
    plan_lines = capture_executed_plans(
        spark, lambda: find_contamination(docs, benchmark)
    ).splitlines()
    filters = [line for line in plan_lines if line.startswith("Filter")]
    assert filters and not any(
        "xxhash64" in line and "pmod" in line for line in filters
    )
