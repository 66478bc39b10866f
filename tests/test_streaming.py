"""Tests that streaming results are independent of batch boundaries, crashes and restarts."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.generation.tables import DatasetSpec, generate_sources
from salesmart.model import SALES
from salesmart.plans.reports import sales_by_region
from salesmart.sources.parquet import read_table, star_views
from salesmart.streaming import reports
from salesmart.streaming.customers import CustomerDimensionStream
from salesmart.streaming.ingest import FactIngest
from salesmart.warehouse import build_snowflake
from tests.datasets import (
    make_edge_case_tables,
    make_customer_delete_row,
    move,
    make_sale_row,
    make_sample_tables,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_table_dfs,
    collect_rows,
    write_parquet_file,
)


@pytest.fixture(scope="module")
def snowflake(spark):
    return build_snowflake(spark, make_table_dfs(spark, make_sample_tables()))


@pytest.fixture
def replay(tmp_path):
    """Return a runner that streams batches, injecting one crash after the second is written.

    Each run uses a new job to simulate a restart. The runner returns one result per batch.
    """

    def crash_after_write(job):
        original_write_batch = job.write_batch

        def write_and_crash(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise RuntimeError("crashed on purpose")

        job.write_batch = write_and_crash
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job.catch_up(f"{tmp_path}/inbox")

    def run(job_class, context, batches):
        results = []
        for batch_index, rows in enumerate(batches):
            write_parquet_file(
                tmp_path / "inbox" / f"{batch_index}.parquet", job_class.feed, rows
            )
            if batch_index == 1:
                crash_after_write(job_class(context, f"{tmp_path}/target"))
            job = job_class(context, f"{tmp_path}/target")
            job.catch_up(f"{tmp_path}/inbox")
            results.append(job.read())
        return results

    return run


def test_ingest_deduplicates_sales_and_quarantines_invalid_rows(
    spark, snowflake, replay, tmp_path
):
    orphan = make_sale_row(2, time_id=5000, product=99)
    null_key_sale = make_sale_row(3, product=99, customer=None, seller=None)
    batches = [
        [make_sale_row(1), make_sale_row(1), orphan],
        [null_key_sale, make_sale_row(4), make_sale_row(1)],
        [orphan, make_sale_row(4)],
    ]
    result_df = replay(FactIngest, snowflake, batches)[-1]
    expected = [
        (1, "loaded", None, date(2022, 1, 1)),
        (2, "orphan", "time_id", None),
        (3, "null_value", "customer_id", date(2022, 1, 1)),
        (4, "loaded", None, date(2022, 1, 1)),
    ]
    assert_rows_equal(
        result_df.select("sale_id", "outcome", "bad_column", "sale_date"), expected
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/target", SALES),
        [make_sale_row(1), make_sale_row(4)],
    )


def test_sales_by_region_matches_batch_report(spark, awkward_dir, replay):
    star = star_views(spark, awkward_dir)
    sales = make_edge_case_tables()["sales_facts"]
    results = replay(
        reports.SalesByRegionStream, star, [sales[:9], sales[9:900], [], sales[900:]]
    )
    assert_rows_equal(results[-1], collect_rows(sales_by_region(star)))


def test_top_products_are_reranked_after_returns_and_new_sales(snowflake, replay):
    batches = [
        [
            make_sale_row(1, product=1, quantity=5),
            make_sale_row(2, product=2, quantity=3),
            make_sale_row(3, product=99),
        ],
        [make_sale_row(4, product=1, quantity=-4)],
        [make_sale_row(5, product=1, quantity=2)],
    ]
    rankings = [
        collect_rows(result_df.select("sales_rank", "product_id", "total_quantity"))
        for result_df in replay(reports.TopProductsStream, snowflake, batches)
    ]
    assert rankings == [
        [(1, 1, 5), (2, 2, 3)],
        [(1, 2, 3), (2, 1, 1)],
        [(1, 1, 3), (2, 2, 3)],
    ]


def test_daily_sales_deduplicates_and_aggregates_late_rows_by_sale_date(
    snowflake, replay
):
    null_amount_sale = (*make_sale_row(9, time_id=2, customer=None)[:-1], None)
    batches = [
        [
            make_sale_row(1, time_id=1, customer=1),
            make_sale_row(2, time_id=1096),
            null_amount_sale,
        ],
        [
            make_sale_row(3, time_id=1, customer=1),
            make_sale_row(4, time_id=1, customer=99),
            make_sale_row(5, time_id=None),
        ],
        [make_sale_row(1, time_id=1, customer=1)],
    ]
    expected = [
        (date(2022, 1, 1), 3, Decimal(30), 2),
        (date(2022, 1, 2), 1, None, 0),
        (date(2024, 12, 31), 1, Decimal(10), 1),
    ]
    assert_rows_equal(
        replay(reports.DailySalesStream, snowflake, batches)[-1], expected
    )


def test_stale_update_does_not_overwrite_newer_or_restore_deleted_rows(
    snowflake, replay
):
    batches = [
        [
            move(1, "2023-06-01", customer=1, city=2),
            make_customer_delete_row(2, "2023-06-01", customer=2),
        ],
        [
            move(3, "2023-01-01", customer=1, city=3),
            move(4, "2023-06-01", customer=3, city=99),
        ],
        [
            move(5, "2023-01-01", customer=2, city=1),
            move(6, "2023-01-01", customer=3, city=1),
        ],
    ]
    result_df = replay(CustomerDimensionStream, snowflake, batches)[-1]
    assert collect_rows(result_df) == [
        (1, "C1", None, None, None, "Birch", "South", "Aland")
    ]


@pytest.mark.parametrize(
    ("job_class", "table", "record"),
    [
        (
            CustomerDimensionStream,
            "dim_customer",
            lambda n: move(n, "2023-01-01", n, city=1),
        ),
        (
            reports.TopProductsStream,
            "product_totals",
            lambda n: make_sale_row(n, product=n),
        ),
    ],
)
def test_small_batches_keep_storage_growth_and_directory_count_bounded(
    spark, tmp_path, job_class, table, record
):
    def get_file_sizes():
        return {
            file: file.stat().st_size for file in (tmp_path / table).rglob("*.parquet")
        }

    sources = generate_sources(spark, DatasetSpec(customers=50_000, products=50_000))
    job = job_class(build_snowflake(spark, sources), str(tmp_path))
    write_parquet_file(
        tmp_path / "inbox" / "all.parquet", job.feed, list(map(record, range(50_000)))
    )
    job.catch_up(f"{tmp_path}/inbox")
    base_sizes = get_file_sizes()

    for n in range(20):
        write_parquet_file(
            tmp_path / "inbox" / f"{n}.parquet", job.feed, [record(n + 1)]
        )
    job.catch_up(f"{tmp_path}/inbox", files_per_batch=1)
    assert base_sizes.items() < get_file_sizes().items()
    assert sum(get_file_sizes().values()) < 1.1 * sum(base_sizes.values())
    assert len(list(tmp_path.glob("*/0000*"))) <= 12


def test_weekly_windows_start_on_monday_and_accept_late_records(spark, replay):
    sunday_night = datetime(2023, 1, 1, 23, 59, 59)
    monday = datetime(2023, 1, 2)
    batches = [
        [(1, sunday_night, "q", 10.0, 20.0), (2, monday, "q", 5.0, 5.0)],
        [(3, datetime(2022, 12, 26), "q", 0.0, 40.0), (4, monday, "q", None, 1.0)],
    ]
    expected = [
        (date(2022, 12, 26), "q", 2, 5.0, 30.0, 1),
        (date(2023, 1, 2), "q", 1, 5.0, 5.0, 0),
    ]
    assert_rows_equal(replay(reports.WeeklyTimingsStream, spark, batches)[-1], expected)


def test_running_stream_processes_one_file_per_batch(snowflake, tmp_path):
    for sale_id in range(2):
        write_parquet_file(
            tmp_path / "inbox" / f"{sale_id}.parquet", SALES, [make_sale_row(sale_id)]
        )
    job = reports.SalesByRegionStream(snowflake, f"{tmp_path}/target")
    query = job.start(
        f"{tmp_path}/inbox", files_per_batch=1, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.stored.has_batch("batch-1")
    finally:
        query.stop()
    assert collect_rows(job.read()) == [("North", 20, 2, 10.0)]


def test_stream_config_does_not_leak_into_session(spark, snowflake, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "sales.parquet", SALES, [make_sale_row(1)])
    conf_before = spark.conf.getAll
    job = reports.DailySalesStream(snowflake, f"{tmp_path}/target")
    query = job.start(f"{tmp_path}/inbox", state_partitions=2)
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert (
        state["numShufflePartitions"] == 2
        and "rocksdbPutCount" in state["customMetrics"]
    )
    assert spark.conf.getAll == conf_before


def test_stateless_stream_batches_use_adaptive_execution(snowflake, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "sales.parquet", SALES, [make_sale_row(1)])
    job = FactIngest(snowflake, f"{tmp_path}/target")
    plans = []
    job.write_batch = lambda batch_df, batch_id: plans.append(
        get_final_plan(batch_df.distinct())
    )
    job.catch_up(f"{tmp_path}/inbox")
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_ingests_file_with_old_modification_time(snowflake, tmp_path):
    job = FactIngest(snowflake, f"{tmp_path}/target")
    for sale_id in (1, 2):
        write_parquet_file(
            tmp_path / "inbox" / f"{sale_id}.parquet", SALES, [make_sale_row(sale_id)]
        )
        if sale_id == 2:
            os.utime(tmp_path / "inbox" / "2.parquet", (1e9, 1e9))
        job.catch_up(f"{tmp_path}/inbox")
    assert job.read().count() == 2


def test_daily_state_has_one_row_per_shard_and_keeps_initial_shard_count(
    snowflake, tmp_path
):
    sales = [make_sale_row(n, customer=n % 70) for n in range(600)]
    for num_shards, rows in (
        (4, sales[:400]),
        (7, [*sales[200:], (*sales[0][:-1], None)]),
    ):
        write_parquet_file(tmp_path / "inbox" / f"{num_shards}.parquet", SALES, rows)
        job = reports.DailySalesStream(snowflake, f"{tmp_path}/target", num_shards)
        query = job.start(f"{tmp_path}/inbox", state_partitions=2)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    assert collect_rows(job.read()) == [(date(2022, 1, 1), 600, Decimal(6000), 70)]
