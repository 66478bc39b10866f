"""Tests that models beat their baselines on holdout data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from salesmart.learning import queries
from salesmart.learning.discounts import discount_response
from salesmart.learning.subcategory import suggest_subcategories
from salesmart.model import PRODUCTS, SUBCATEGORIES
from salesmart.warehouse import build_snowflake
from tests.datasets import make_edge_case_tables, make_sale_row, make_sample_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    make_table_dfs,
    collect_rows,
    run_duckdb_sql,
    write_tables,
)

MODELS = [
    queries.customer_segments,
    queries.forecast_daily_sales,
    queries.predict_repeat_purchase,
    queries.recommend_products,
    queries.suggest_subcategory,
]


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize(
    ("query", "horizon", "outcome"),
    [
        (queries.forecast_daily_sales, 90, ["actual_count"]),
        (queries.predict_repeat_purchase, 180, ["bought_again"]),
        (queries.recommend_products, 180, []),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, horizon, outcome
):
    tables = make_edge_case_tables()
    cutoff = max(day[1] for day in tables["time_dimension"]) - timedelta(horizon)
    holdout_time_ids = {day[0] for day in tables["time_dimension"] if day[1] > cutoff}
    tables["sales_facts"] = [
        row for row in tables["sales_facts"] if row[1] not in holdout_time_ids
    ]
    expected = collect_rows(query(spark, write_tables(tmp_path, tables)).drop(*outcome))
    assert expected
    assert_rows_equal(query(spark, awkward_dir).drop(*outcome), expected)


def compute_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def compute_best_known_inertia(points):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.permutation(np.unique(points, axis=0))[:5]
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segment_inertia_is_close_to_best_known(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rfm_sql = """
        SELECT customer_id, (SELECT max(date) FROM time_dimension) - max(date), count(*),
               coalesce(sum(total_amount), 0)::DOUBLE
        FROM sales_facts JOIN customers USING (customer_id) JOIN time_dimension USING (time_id)
        GROUP BY customer_id
    """
    result_df = queries.customer_segments(spark, data_dir)
    assert_rows_equal(result_df.drop("segment"), run_duckdb_sql(rfm_sql, data_dir)[1])

    result_array = np.array(collect_rows(result_df))
    log_rfm = np.log1p(result_array[:, 1:4].clip(min=0))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = result_array[:, 4]
    assert set(labels) == {0, 1, 2, 3, 4}
    assert compute_inertia(points, labels) <= 1.1 * compute_best_known_inertia(points)


def test_five_distinct_profiles_get_separate_segments_even_when_similar(
    spark, tmp_path
):
    amounts = ["1", "1", "5000", "5000.50", "5001", "5001", "5002"]
    tables = make_sample_tables()
    tables["customers"] = [(n, "C", None, None, 1, None) for n in range(len(amounts))]
    tables["sales_facts"] = [
        make_sale_row(n, customer=n, price=price) for n, price in enumerate(amounts)
    ]
    result_df = queries.customer_segments(
        spark, write_tables(tmp_path, tables)
    ).orderBy("customer_id")
    assert [row.segment for row in result_df.collect()] == [0, 0, 1, 2, 3, 3, 4]


@pytest.mark.parametrize(
    ("sales", "line"),
    [
        (
            [("0", 2), ("0.1", 4), ("0.2", 6), ("0.3", 1), ("0.1", 11)],
            (3, 20.0, 2.0, 1.0),
        ),
        ([("0.1", 2), ("0.1", 4)], (2, None, None, None)),
        ([("0.1", 3), ("0.2", 3)], (2, 0.0, 3.0, None)),
    ],
)
def test_discount_response_fits_linear_regression(spark, sales, line):
    facts = [
        make_sale_row(1, discount=discount, quantity=quantity)
        for discount, quantity in sales
    ]
    snowflake = build_snowflake(
        spark, make_table_dfs(spark, make_sample_tables() | {"sales_facts": facts})
    )
    assert_rows_equal(discount_response(snowflake), [(1, *line)])


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    counts_sql = """
        SELECT category_id, date, count(*) FROM sales_facts JOIN time_dimension USING (time_id)
        JOIN products USING (product_id) JOIN subcategories USING (subcategory_id)
        JOIN categories USING (category_id) GROUP BY ALL
    """
    counts = Counter(
        {row[:2]: row[2] for row in run_duckdb_sql(counts_sql, sample_dir)[1]}
    )
    cutoff = date(2024, 12, 31) - timedelta(90)
    means = Counter()
    for (category, day), n in counts.items():
        means[category] += n / (1096 - 90) if day <= cutoff else 0

    rows = collect_rows(queries.forecast_daily_sales(spark, sample_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 90 * len(means)
    assert all(actual == counts[category, day] for category, day, actual, _ in rows)
    total_abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(actual - means[category]) for category, _, actual, _ in rows
    )


@pytest.mark.parametrize(
    "days", [[1], [1006], [600, 1006], range(900, 1007), range(1, 1007)]
)
def test_forecast_is_bounded_for_sparse_or_constant_history(spark, tmp_path, days):
    tables = make_sample_tables() | {
        "sales_facts": [make_sale_row(day, time_id=day) for day in days]
    }
    rows = queries.forecast_daily_sales(spark, write_tables(tmp_path, tables)).collect()
    assert len(rows) == 90 and all(0 <= row.forecast_count < 1.01 for row in rows)


@pytest.mark.parametrize("length", [27, 365])
def test_forecast_is_stable_with_one_extra_day_of_history(spark, tmp_path, length):
    def compute_forecast_total(n_days):
        days = range(1007 - n_days, 1007)
        growing_sales = [
            make_sale_row(day * 100 + n, day)
            for day in days
            for n in range((day - 620) // 20)
        ]
        data_dir = write_tables(
            tmp_path / str(n_days),
            make_sample_tables() | {"sales_facts": growing_sales},
        )
        return sum(
            row.forecast_count
            for row in queries.forecast_daily_sales(spark, data_dir).collect()
        )

    assert compute_forecast_total(length + 1) == pytest.approx(
        compute_forecast_total(length), rel=0.01
    )


def test_repeat_customers_get_higher_probabilities(spark, sample_dir):
    labels_sql = """
        SELECT customer_id, max(date) FILTER (date <= '2024-07-04') AS last,
               max(date) > '2024-07-04'
        FROM sales_facts JOIN customers USING (customer_id) JOIN time_dimension USING (time_id)
        GROUP BY customer_id HAVING last IS NOT NULL
    """
    result_df = queries.predict_repeat_purchase(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("probability"), run_duckdb_sql(labels_sql, sample_dir)[1]
    )
    bought_again, probabilities = map(
        np.array, zip(*collect_rows(result_df.select("bought_again", "probability")))
    )
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert (
        probabilities[bought_again][:, None] > probabilities[~bought_again]
    ).mean() >= 0.85


@pytest.mark.parametrize(
    "visits",
    [
        [(1, 900)],
        [(1, 1), (2, 1)],
        [(1, 1), (1, 800), (2, 1)],
        [(1, 700), (1, 800), (2, 1)],
    ],
)
def test_probabilities_are_valid_with_minimal_training_data(spark, tmp_path, visits):
    sales = [
        make_sale_row(n, time_id, customer=customer)
        for n, (customer, time_id) in enumerate(visits)
    ]
    data_dir = write_tables(tmp_path, make_sample_tables() | {"sales_facts": sales})
    rows = queries.predict_repeat_purchase(spark, data_dir).collect()
    assert rows and all(0 <= row.probability <= 1 for row in rows)


def get_recommendations_and_split(spark, data_dir):
    purchases_sql = """
        SELECT DISTINCT customer_id, product_id, date + 180 > (SELECT max(date) FROM time_dimension)
        FROM sales_facts JOIN customers USING (customer_id) JOIN products USING (product_id)
        JOIN time_dimension USING (time_id)
    """
    recommendations = defaultdict(list)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in run_duckdb_sql(purchases_sql, data_dir)[1]:
        (holdout if is_holdout else train)[customer].add(product)
    for customer, rank, product in sorted(
        collect_rows(queries.recommend_products(spark, data_dir))
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations, train, holdout


def test_recommendations_match_brute_force_top_k(spark, awkward_dir, as_if_large):
    recommendations, train, _ = get_recommendations_and_split(spark, awkward_dir)
    subcategories = {row[0]: row[3] for row in make_edge_case_tables()["products"]}
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    subcategory_counts = Counter(
        subcategories[product] for product in buyer_counts.elements()
    )
    for customer, purchased in train.items():
        affinity = Counter(subcategories[product] for product in purchased)
        scores = {
            product: n
            * (
                affinity[subcategories[product]]
                / subcategory_counts[subcategories[product]]
                + 10 / buyer_counts.total()
            )
            for product, n in buyer_counts.items()
            if product not in purchased
        }
        assert len(set(recommendations[customer])) == len(recommendations[customer])
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores[product] for product in recommendations[customer]
        ] == pytest.approx(top_scores)
    assert min(len(recommendations[customer]) for customer in train) < 10


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommendations, train, holdout = get_recommendations_and_split(spark, sample_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        hits += len(holdout[customer].intersection(recommendations[customer]))
        candidates = [product for product in best_sellers if product not in purchased]
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    assert hits > 1.1 * baseline_hits


@pytest.mark.parametrize(
    ("data", "accuracy"), [("sample_dir", 0.5), ("large_sample_dir", 0.8)]
)
def test_subcategory_suggestions_meet_accuracy_threshold(
    spark, request, data, accuracy
):
    rows = collect_rows(
        queries.suggest_subcategory(spark, request.getfixturevalue(data))
    )
    label_pairs = [
        (actual, predicted) for _, actual, predicted in rows if actual is not None
    ]
    assert {row[2] for row in rows} <= {actual for actual, _ in label_pairs}
    assert sum(
        actual == predicted for actual, predicted in label_pairs
    ) >= accuracy * len(label_pairs)


@pytest.fixture
def suggest(spark):
    def get_suggestions(*products):
        rows = [
            (n, name, "", label, price)
            for n, (name, label, price) in enumerate(products)
        ]
        subcategories_df = make_df(
            spark, SUBCATEGORIES, [(n, "", 1) for n in (1, 2, 3)]
        )
        result_df = suggest_subcategories(
            make_df(spark, PRODUCTS, rows), subcategories_df
        )
        return [row[2] for row in sorted(collect_rows(result_df))]

    return get_suggestions


@pytest.mark.parametrize("own_label", [1, 2, 3, 99, None])
def test_suggestion_ignores_own_label_and_name_case(suggest, own_label):
    price = Decimal(20)
    other_products = [
        ("Acme Straße", 1, price),
        *[("Acme Saw", 2, price)] * 2,
        (None, None, Decimal(0)),
    ]
    assert suggest(("NEW STRASSE", own_label, price), *other_products)[0] == 1


def test_suggestion_requires_another_labelled_product(suggest):
    assert suggest(("Saw", 1, None), ("", None, None), (None, 99, Decimal(-1))) == [
        None,
        1,
        1,
    ]
    assert suggest(("Saw", 99, None)) == [None]
