"""Table maintenance gives the same result regardless of batching, ordering or replays."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from salesmart.maintenance import dimensions, facts, history, queries
from salesmart.maintenance.customers import CustomerDimension, FlatCustomerDimension
from salesmart.maintenance.summaries import MonthlySummary
from salesmart.model import CALENDAR, CUSTOMER_UPDATES, CUSTOMERS, SALES
from salesmart.sources import files
from salesmart.sources.catalog import IncompleteWarehouseError
from salesmart.sources.clustered import SalesByYear
from salesmart.sources.ledger import SaleIdIndex
from salesmart.sources.parquet import read_table
from salesmart.warehouse import build_snowflake
from tests.datasets import (
    make_edge_case_tables,
    make_calendar_row,
    make_customer_delete_row,
    move,
    make_sale_row,
    make_sample_tables,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    make_table_dfs,
    collect_rows,
    count_scanned_rows,
    run_duckdb_sql,
    find_reference_sql_file,
    inject_failure,
    write_tables,
)


@pytest.fixture(scope="module")
def sources(spark):
    return make_table_dfs(spark, make_sample_tables())


def test_small_merge_writes_only_changed_rows(spark, tmp_path):
    dimension = CustomerDimension(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dimension.read()
    dimension.load(make_df(spark, CUSTOMERS, make_edge_case_tables()["customers"]))
    files_before = set(dimension.read().inputFiles())
    dimension.merge(
        make_df(spark, CUSTOMER_UPDATES, [move(1, "2023-01-01", customer=0, city=2)])
    )
    files_after = set(dimension.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )


def test_refresh_returns_only_changed_star_rows(spark, sources, tmp_path):
    dimension = FlatCustomerDimension(build_snowflake(spark, sources), str(tmp_path))
    dimension.load(sources["customers"])
    city_by_customer = {1: 1, 2: 1, 3: 99, 4: 2, 5: None}
    updates = [
        move(customer, "2023-01-01", customer, city)
        for customer, city in city_by_customer.items()
    ]
    expected = [
        (2, "update", "South", "North"),
        (3, "delete", "North", None),
        (4, "insert", None, "South"),
    ]
    assert_rows_equal(
        dimension.refresh(make_df(spark, CUSTOMER_UPDATES, updates)), expected
    )
    assert (
        collect_rows(dimension.refresh(make_df(spark, CUSTOMER_UPDATES, updates))) == []
    )


@pytest.mark.parametrize("updates_per_task", [0, 20])
def test_history_matches_reference_sql_when_updates_are_split_across_tasks(
    spark, awkward_dir, as_if_large, updates_per_task
):
    customers_df, updates_df = (
        read_table(spark, awkward_dir, t) for t in (CUSTOMERS, CUSTOMER_UPDATES)
    )
    _, expected = run_duckdb_sql(
        find_reference_sql_file(queries.customer_history).read_text(), awkward_dir
    )
    assert_rows_equal(
        history.build_customer_history(customers_df, updates_df, updates_per_task),
        expected,
    )


@pytest.mark.parametrize("updates_per_task", [0, 100])
def test_history_tracks_customer_update_delete_and_reinsert(
    spark, sources, as_if_large, updates_per_task
):
    updates = [
        move(1, "2022-01-01", customer=1, city=1),
        move(2, "2022-02-01", customer=1, city=3),
        move(3, "2022-02-01", customer=1, city=2),
        move(4, "2022-03-01", customer=1, city=2),
        make_customer_delete_row(7, "2022-04-01", customer=1),
        make_customer_delete_row(6, "2022-05-01", customer=1),
        move(5, "2022-06-01", customer=1, city=2),
        make_customer_delete_row(8, "2022-01-01", customer=9),
    ]
    history_df = history.build_customer_history(
        sources["customers"].where("customer_id = 1"),
        make_df(spark, CUSTOMER_UPDATES, updates * 2),
        updates_per_task,
    )
    expected = [
        (1, 1, None, datetime(2022, 2, 1)),
        (2, 2, datetime(2022, 2, 1), datetime(2022, 4, 1)),
        (3, 2, datetime(2022, 6, 1), None),
    ]
    assert_rows_equal(
        history_df.select("version_no", "city_id", "valid_from", "valid_to"), expected
    )


def test_region_as_sold_uses_end_of_day_city_and_ignores_deletes(spark, sources):
    sales_df = make_df(
        spark,
        SALES,
        [make_sale_row(day, time_id=day, price=10**day) for day in (1, 2, 3, 4)],
    )
    updates = [
        move(1, "2022-01-02 23:59:59.999999", customer=1, city=2),
        make_customer_delete_row(2, "2022-01-03", customer=1),
        move(3, "2022-01-04", customer=1, city=None),
    ]
    snowflake = build_snowflake(spark, sources).with_facts(sales_df)
    result = history.sales_by_region_as_sold(
        snowflake, make_df(spark, CUSTOMER_UPDATES, updates)
    )
    assert_rows_equal(result, [("North", 2022, 10, 1), ("South", 2022, 1100, 2)])


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_overlapping_batches_are_deduplicated(spark, tmp_path, request, size):
    request.getfixturevalue(size)
    warehouse_dir = str(tmp_path)
    facts.load_new_sales(
        make_df(spark, SALES, [make_sale_row(5), make_sale_row(5), make_sale_row(9)]),
        warehouse_dir,
    )
    initial_files = set(read_table(spark, warehouse_dir, SALES).inputFiles())
    for batch in (
        [make_sale_row(9), make_sale_row(-1, customer=None), make_sale_row(7)],
        [],
        [make_sale_row(5), make_sale_row(9)],
    ):
        facts.load_new_sales(make_df(spark, SALES, batch), warehouse_dir)

    stored_df = read_table(spark, warehouse_dir, SALES)
    assert_rows_equal(
        stored_df,
        [
            make_sale_row(-1, customer=None),
            make_sale_row(5),
            make_sale_row(7),
            make_sale_row(9),
        ],
    )
    assert initial_files <= set(stored_df.inputFiles())


def test_id_index_is_pruned_and_not_shuffled_when_batch_has_old_duplicate(
    spark, tmp_path, as_if_large
):
    null_exprs = [f"NULL AS {column}" for column in SALES.columns[1:]]
    facts.load_new_sales(
        spark.range(2_000_000).selectExpr("id AS sale_id", *null_exprs), str(tmp_path)
    )
    batch_df = make_df(
        spark,
        SALES,
        [make_sale_row(7), make_sale_row(1_999_999), make_sale_row(2_000_000)],
    )
    new_sales_df = SaleIdIndex(spark, str(tmp_path)).unseen(batch_df)
    assert 0 < count_scanned_rows(new_sales_df, "_ledger") < 200_000
    assert collect_rows(new_sales_df) == [make_sale_row(2_000_000)]
    index_join_plan = re.search(
        r"LeftSemi.*?FileScan.*?sale_ids", get_final_plan(new_sales_df), re.DOTALL
    )[0]
    assert "Exchange" not in index_join_plan


def test_sales_missing_from_id_index_are_not_reinserted(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "with space", {"sales_facts": [make_sale_row(1), make_sale_row(1)]}
    )
    with inject_failure(SaleIdIndex, "_write", when=lambda *args: args[-1] == "append"):
        with pytest.raises(OSError, match="stopped on purpose"):
            facts.load_new_sales(
                make_df(spark, SALES, [make_sale_row(1), make_sale_row(2)]),
                warehouse_dir,
            )
    facts.load_new_sales(
        make_df(spark, SALES, [make_sale_row(2), make_sale_row(3)]), warehouse_dir
    )
    assert_rows_equal(
        read_table(spark, warehouse_dir, SALES),
        [make_sale_row(1), make_sale_row(1), make_sale_row(2), make_sale_row(3)],
    )


def test_restate_year_recovers_from_failure_after_old_files_are_deleted(
    spark, sources, tmp_path
):
    sales_table = SalesByYear(spark, str(tmp_path))
    sales_table.store(sources["sales_facts"], sources["time_dimension"])
    with inject_failure(files, "move"), pytest.raises(
        OSError, match="stopped on purpose"
    ):
        facts.restate_year(sales_table, 2023)
    with pytest.raises(IncompleteWarehouseError):
        sales_table.read()
    facts.restate_year(sales_table, 2023)
    assert_rows_equal(
        sales_table.read().select(*SALES.columns), make_sample_tables()["sales_facts"]
    )


def test_restate_year_is_idempotent_and_preserves_other_partitions(
    spark, sources, tmp_path
):
    def make_sale_with_wrong_total(sale_id, time_id, quantity=1, price="10.00"):
        return (
            sale_id,
            time_id,
            1,
            1,
            1,
            quantity,
            Decimal(price),
            Decimal(0),
            Decimal(7),
        )

    overflow_sale = make_sale_with_wrong_total(
        4, 400, quantity=2**31 - 1, price="9999999999.99"
    )
    sales = [
        make_sale_with_wrong_total(1, 1),
        make_sale_with_wrong_total(2, 400),
        make_sale_with_wrong_total(3, 400, quantity=None),
        overflow_sale,
    ]
    sales_table = SalesByYear(spark, str(tmp_path))
    sales_table.store(make_df(spark, SALES, sales * 2), sources["time_dimension"])
    other_year_files = set(tmp_path.glob("*/sale_year=2022/*"))
    for year in (2023, 2023, 1999):
        facts.restate_year(sales_table, year)
        totals_df = sales_table.read().select("sale_id", "total_amount")
        assert_rows_equal(totals_df, [(1, 7), (1, 7), (2, 10), (3, 7), (4, 7)])
    assert (
        other_year_files
        and set(tmp_path.glob("*/sale_year=2022/*")) == other_year_files
    )


def test_monthly_summary_includes_late_sales_and_ignores_replayed_batches(
    spark, sources, tmp_path
):
    batches = {
        "first": [
            make_sale_row(1, time_id=1),
            make_sale_row(2, time_id=40),
            make_sale_row(3, time_id=40, product=None),
        ],
        "late": [
            make_sale_row(4, time_id=2, quantity=2),
            make_sale_row(5, time_id=41, product=None),
            make_sale_row(6, None),
        ],
        "empty": [],
    }
    for batch_id in ("first", "late", "empty", "first", "late"):
        summary = MonthlySummary(sources["time_dimension"], str(tmp_path))
        summary.add(make_df(spark, SALES, batches[batch_id]), batch_id)
    expected = [
        (2022, 1, 1, 2, 3, 30),
        (2022, 2, 1, 1, 1, 10),
        (2022, 2, None, 2, 2, 20),
    ]
    assert_rows_equal(summary.read(), expected)


def test_inferred_members_are_added_once(spark, sources, tmp_path):
    warehouse_dir = write_tables(tmp_path, make_sample_tables())
    sales_df = make_df(
        spark,
        SALES,
        [
            make_sale_row(1, 9, customer=7),
            make_sale_row(2, None, customer=7, product=None),
        ],
    )
    added_df = dimensions.add_inferred_members(
        sales_df, sources["time_dimension"], warehouse_dir
    )
    assert collect_rows(added_df) == [("customers", 7, 2, 20, date(2022, 1, 9))]
    assert (
        collect_rows(
            dimensions.add_inferred_members(
                sales_df, sources["time_dimension"], warehouse_dir
            )
        )
        == []
    )
    assert_rows_equal(
        read_table(spark, warehouse_dir, CUSTOMERS),
        [*make_sample_tables()["customers"], (7, *[None] * 5)],
    )


def test_extend_calendar_continues_from_max_date_and_max_id(spark, tmp_path):
    existing_rows = [
        make_calendar_row(50, date(2024, 1, 1)),
        make_calendar_row(3, date(2024, 2, 28)),
    ]
    warehouse_dir = write_tables(tmp_path, {"time_dimension": existing_rows})
    new_rows = [
        make_calendar_row(51, date(2024, 2, 29)),
        make_calendar_row(52, date(2024, 3, 1)),
    ]
    assert_rows_equal(
        dimensions.extend_calendar(spark, warehouse_dir, days=2), new_rows
    )
    assert_rows_equal(
        read_table(spark, warehouse_dir, CALENDAR), existing_rows + new_rows
    )
