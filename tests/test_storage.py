"""Tests for the catalog, partitioned and bucketed fact tables, and versioned and scratch tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from salesmart.model import COUNT, COUNTRIES, ID, SALES, SNOWFLAKE, STAR, Table
from salesmart.operators.frames import row_counts
from salesmart.sources import catalog
from salesmart.sources.clustered import SalesByCustomer, SalesByYear
from salesmart.sources.layered import LayeredTable
from salesmart.sources.parquet import append_rows, read_table
from salesmart.sources.queries import schema_info
from salesmart.sources.scratch import ScratchTables, materialize, temporary_table
from salesmart.sources.versioned import VersionedTable
from salesmart.warehouse import build_snowflake, build_star
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    make_table_dfs,
    overridden,
    collect_rows,
    count_scanned_rows,
    write_parquet_file,
    write_tables,
)


@pytest.fixture(scope="module")
def sources(spark):
    return make_table_dfs(spark, make_sample_tables())


def with_runtime_error(df):
    return df.where(raise_error("broken on purpose").isNull())


def test_saved_warehouse_is_readable_by_path_and_database(spark, sources, tmp_path):
    location = f"{tmp_path}/with space"
    catalog.save_warehouse(build_star(spark, sources), location, "shop")
    expected = [(1, "S1", None, "South", "Aland"), (2, "S2", None, "North", "Aland")]
    assert_rows_equal(
        catalog.open_warehouse(spark, location)["dim_salesperson"], expected
    )
    assert_rows_equal(spark.table("shop.dim_salesperson"), expected)


def test_create_schema_truncates_existing_tables(spark, sources, tmp_path):
    catalog.save_warehouse(build_snowflake(spark, sources), str(tmp_path))
    warehouse = catalog.create_schema(spark, SNOWFLAKE, str(tmp_path))
    assert_rows_equal(
        row_counts(warehouse.tables), [(table.name, 0) for table in SNOWFLAKE]
    )
    assert all(warehouse[table.name].schema == table.schema for table in SNOWFLAKE)


def test_incomplete_warehouse_cannot_be_opened_until_reloaded(spark, sources, tmp_path):
    catalog.save_warehouse(build_star(spark, sources), str(tmp_path))
    failing_sources = sources | {
        "sales_facts": with_runtime_error(sources["sales_facts"])
    }
    with pytest.raises(Exception, match="broken on purpose"):
        catalog.save_warehouse(build_star(spark, failing_sources), str(tmp_path))
    with pytest.raises(catalog.IncompleteWarehouseError):
        catalog.open_warehouse(spark, str(tmp_path))

    catalog.save_warehouse(build_star(spark, sources), str(tmp_path))
    reopened = catalog.open_warehouse(spark, str(tmp_path), STAR)
    assert_rows_equal(reopened.facts, make_sample_tables()["sales_facts"])


def test_missing_source_column_leaves_previous_load_intact(spark, sources, tmp_path):
    catalog.save_warehouse(build_star(spark, sources), str(tmp_path))
    invalid_sources = sources | {"cities": sources["cities"].drop("city_name")}
    with pytest.raises(Exception, match="city_name"):
        catalog.save_warehouse(build_star(spark, invalid_sources), str(tmp_path))
    assert catalog.open_warehouse(spark, str(tmp_path)).facts.count() == 6


def test_save_refuses_to_overwrite_sources_or_other_layout(spark, sources, tmp_path):
    source_dir = write_tables(tmp_path / "sources", make_sample_tables())
    snowflake_dir = f"{tmp_path}/other"
    catalog.create_schema(spark, SNOWFLAKE, snowflake_dir)
    for location in (source_dir, snowflake_dir):
        with pytest.raises(FileExistsError):
            catalog.save_warehouse(build_star(spark, sources), location)


def test_data_dictionary_lists_both_layouts(spark, awkward_dir):
    entries = collect_rows(schema_info(spark, awkward_dir))
    assert len(entries) == 83
    assert sum(entry[-1] for entry in entries) == 15
    assert [
        entry[2:] for entry in entries if entry[:2] == ("snowflake", "dim_customer")
    ] == [
        (0, "customer_id", "bigint", True, True),
        (1, "customer_name", "string", True, False),
        (2, "email", "string", False, False),
        (3, "phone", "string", False, False),
        (4, "registration_date", "date", False, False),
        (5, "city_id", "bigint", True, False),
    ]
    assert [entry[3:5] for entry in entries if entry[:2] == ("star", "dim_product")][
        3:
    ] == [
        ("unit_price", "decimal(12,2)"),
        ("subcategory_name", "string"),
        ("category_name", "string"),
    ]


def test_period_query_prunes_other_year_partitions(spark, sources, tmp_path):
    calendar_df = sources["time_dimension"]
    table = SalesByYear(spark, str(tmp_path))
    sales = make_sample_tables()["sales_facts"] + [
        make_sale_row(7, time_id=None),
        make_sale_row(8, time_id=5000),
    ]
    table.store(make_df(spark, SALES, sales), calendar_df)
    year_counts_df = table.read().groupBy("sale_year").count()
    assert_rows_equal(year_counts_df, [(2022, 1), (2023, 3), (2024, 2), (None, 2)])

    (other_year_file,) = tmp_path.glob("*/sale_year=2023/*.parquet")
    other_year_file.write_text("damaged for the test")
    q4_df = table.daily_sales(calendar_df, 2024, "Q4").select(
        "sale_date", "total_quantity"
    )
    assert collect_rows(q4_df) == [(date(2024, 12, 31), 1)]
    assert collect_rows(table.daily_sales(calendar_df, 1999, "Q1")) == []

    table.store(make_df(spark, SALES, sales[:1]), calendar_df)
    assert table.read().count() == 1


def test_customer_lookup_prunes_buckets_and_avoids_shuffle(
    spark, sources, tmp_path, as_if_large
):
    for _ in range(2):
        table = SalesByCustomer.store(
            sources["sales_facts"], sources["customers"], str(tmp_path)
        )
    purchases_df = table.purchases(2).select("sale_id", "customer_name")
    assert_rows_equal(purchases_df, [(5, "C2"), (6, "C2")])
    assert count_scanned_rows(table.purchases(2), "sales_facts") < 6
    assert "partitioning" not in get_final_plan(
        purchases_df
    ) and "Bucketed" not in get_final_plan(purchases_df)
    assert collect_rows(table.purchases()) == []


def test_append_ignores_uncommitted_files(spark, tmp_path):
    staged_path = "sales_facts.parquet/_temporary/0/task_202401010000_0001_m_000000/part-0.parquet"
    write_parquet_file(tmp_path / staged_path, SALES, [make_sale_row(1)])
    append_rows(make_df(spark, SALES, [make_sale_row(1)]), str(tmp_path), SALES)
    assert collect_rows(read_table(spark, str(tmp_path), SALES)) == [make_sale_row(1)]


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), COUNTRIES, partition_by="country_id DIV 10"
        )
        assert not table.exists() and collect_rows(table.read()) == []
        table.overwrite(make_df(spark, COUNTRIES, [(1, "a"), (11, "b")]))
        return table

    @staticmethod
    def add(table, row, batch_id=""):
        table.merge(
            make_df(table.spark, COUNTRIES, [row]),
            lambda old, new: old.union(new),
            batch_id,
        )

    def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(
        self, table
    ):
        snapshot_df = table.read()
        self.add(table, (2, "c"))
        assert_rows_equal(table.read(), [(1, "a"), (2, "c"), (11, "b")])
        assert_rows_equal(snapshot_df, [(1, "a"), (11, "b")])
        (unchanged_file,) = set(snapshot_df.inputFiles()) & set(
            table.read().inputFiles()
        )
        (unused_dir,) = table.unused_folders()
        assert (Path(unchanged_file).parent.name, Path(unused_dir).name) == (
            "part=1",
            "part=0",
        )

    def test_merge_can_empty_a_partition(self, spark, table):
        table.merge(
            make_df(spark, COUNTRIES, [(11, "b")]), lambda old, new: old.exceptAll(new)
        )
        assert collect_rows(table.read()) == [(1, "a")]

    def test_merge_is_atomic_and_retry_is_idempotent(self, spark, table):
        with pytest.raises(Exception, match="broken on purpose"):
            table.merge(
                make_df(spark, COUNTRIES, [(2, "c")]),
                lambda old, _: with_runtime_error(old),
                "monday",
            )
        assert_rows_equal(table.read(), [(1, "a"), (11, "b")])
        for _ in range(2):
            self.add(table, (2, "c"), "monday")
        assert_rows_equal(table.read(), [(1, "a"), (2, "c"), (11, "b")])

    def test_expires_old_versions_but_retains_batch_ids(self, spark, table, tmp_path):
        batch_ids = ["monday", *(f"batch-{n}" for n in (0, 1, 2, 4, 5, 6))]
        for batch_id in batch_ids:
            self.add(table, (2, batch_id), batch_id)
        assert len(list(tmp_path.iterdir())) == 5
        reopened = VersionedTable(spark, table.path, COUNTRIES, table.partition_by)
        assert all(map(reopened.has_batch, batch_ids)) and reopened.read().count() == 9
        assert not any(
            map(reopened.has_batch, ["batch-3", "batch-", "batch-01", "monday0"])
        )

    def test_rejects_path_as_batch_id(self, table):
        with pytest.raises(ValueError, match="batch id"):
            self.add(table, (2, "c"), "../elsewhere")


def test_layered_table_bounds_write_amplification_and_layer_count(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_counts_df(num_rows):
        return spark.range(0, num_rows, numPartitions=1).selectExpr(
            "xxhash64(id) AS id", "1 AS n"
        )

    def get_file_sizes():
        return {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}

    table = LayeredTable(
        spark, str(tmp_path), Table("counts", {"id": ID, "n": COUNT}), sum_by_id
    )
    table.overwrite(make_counts_df(100_000))
    base_sizes, written_sizes = get_file_sizes(), {}
    for batch_index in [*range(20), 0]:
        table.add(make_counts_df(100), f"batch-{batch_index}")
        written_sizes |= get_file_sizes()
        assert len(list(tmp_path.iterdir())) <= 9
    assert base_sizes.items() <= get_file_sizes().items()
    assert sum(written_sizes.values()) < 1.1 * sum(base_sizes.values())
    assert_rows_equal(table.read().groupBy("n").count(), [(1, 99_900), (21, 100)])

    table.add(make_counts_df(100_000))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_rows_equal(table.read().groupBy("n").count(), [(2, 99_900), (22, 100)])


def test_scratch_tables_are_deleted_on_replace_and_on_exit(spark):
    def files_exist(files):
        return all(Path(file.removeprefix("file:")).exists() for file in files)

    with ScratchTables() as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(4))
        retained_df = scratch.keep(
            scratch.store(first_df.union(second_df), replacing=[first_df])
        )
        assert files_exist(second_df.inputFiles()) and not files_exist(
            first_df.inputFiles()
        )
    assert retained_df.count() == 7 and not files_exist(second_df.inputFiles())


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with temporary_table(spark.range(3)) as df:
                assert df.count() == 3 and len(list(tmp_path.iterdir())) == 1
            assert list(tmp_path.iterdir()) == []
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )
