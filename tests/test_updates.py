"""Tests for in-place warehouse updates: selective table rewrites and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from salesmart.loading.cycle import StageError, load_layouts
from salesmart.maintenance.changes import refresh_geography
from salesmart.maintenance.compaction import COMPACTION_LOG, compact_sales
from salesmart.maintenance.delivery import IncrementalBatch, apply_incremental_batch
from salesmart.maintenance.star import refresh_star
from salesmart.model import SALES, SNOWFLAKE, STAR
from salesmart.sources import files
from salesmart.sources.catalog import (
    IncompleteWarehouseError,
    open_warehouse,
    replace_table,
)
from salesmart.sources.parquet import read_table
from salesmart.warehouse import build_layout
from tests.datasets import (
    make_customer_delete_row,
    move,
    make_sale_row,
    make_sample_tables,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    make_table_dfs,
    collect_rows,
    inject_failure,
    write_parquet_file,
    write_tables,
)


def make_city_upsert_row(update_id, timestamp, city, name, region):
    return (
        update_id,
        datetime.fromisoformat(timestamp),
        "upsert",
        "city",
        city,
        region,
        None,
        name,
    )


def list_data_files(root_dir):
    return {file for file in Path(root_dir).rglob("*.parquet") if file.is_file()}


def find_changed_tables(root_dir, files_before):
    changed_dirs = {
        str(file.parent.relative_to(root_dir))
        for file in list_data_files(root_dir) ^ files_before
    }
    return {
        table.removesuffix(".parquet") for table in changed_dirs if "/_" not in table
    }


@pytest.fixture
def layouts(spark, tmp_path):
    """Load ``make_sample_tables`` and return the snowflake and star warehouse paths."""
    load_layouts(spark, make_table_dfs(spark, make_sample_tables()), str(tmp_path))
    return f"{tmp_path}/snowflake", f"{tmp_path}/star"


def test_city_update_rewrites_two_tables_and_stale_update_is_ignored(
    spark, layouts, tmp_path
):
    def apply_updates(*updates):
        updates_df = make_table_dfs(spark, {"geography_updates": updates})[
            "geography_updates"
        ]
        return refresh_geography(updates_df, *layouts)

    files_before = list_data_files(tmp_path)
    city_update = make_city_upsert_row(1, "2023-05-01", 1, "Alder", region=2)
    expected = [
        ("snowflake", "dim_city", "update", "Alder", None, None, 1),
        ("star", "dim_customer", "update", "Alder", "South", "Aland", 1),
    ]
    assert_rows_equal(apply_updates(city_update), expected)
    assert find_changed_tables(tmp_path, files_before) == {
        "snowflake/dim_city",
        "star/dim_customer",
    }

    files_before = list_data_files(tmp_path)
    assert (
        collect_rows(
            apply_updates(make_city_upsert_row(2, "2023-01-01", 1, "Aspen", region=3))
        )
        == []
    )
    assert find_changed_tables(tmp_path, files_before) == set()


def test_refresh_star_detects_changed_table(spark, layouts, tmp_path):
    qualified_name = f"{(tmp_path / 'star' / '_DATABASE').read_text()}.dim_product"
    assert spark.table(qualified_name).count() == 3
    category_table = SNOWFLAKE.table("dim_category")
    replace_table(
        make_df(spark, category_table, [(1, "Hardware")]), layouts[0], category_table
    )

    files_before = list_data_files(tmp_path)
    report_df = refresh_star(spark, *layouts)
    assert_rows_equal(report_df.where("rewritten"), [("dim_product", 2, 2, 3, True)])
    assert find_changed_tables(tmp_path, files_before) == {"star/dim_product"}
    assert (
        collect_rows(spark.table(qualified_name).select("category_name"))
        == [("Hardware",)] * 2
    )


def test_interrupted_incremental_batch_completes_on_retry(spark, layouts, tmp_path):
    source_tables = make_sample_tables()
    feeds = {
        "sales_facts": [
            source_tables["sales_facts"][0],
            make_sale_row(7, customer=4),
            make_sale_row(7, customer=4),
        ],
        "customer_updates": [
            move(1, "2023-01-01", 4, city=9),
            make_customer_delete_row(2, "2023-01-01", 2),
        ],
        "geography_updates": [
            make_city_upsert_row(1, "2023-01-01", 9, "Ivy", region=2)
        ],
    }
    batch = IncrementalBatch.read(spark, write_tables(tmp_path / "delivery", feeds))
    with inject_failure(
        files, "move", when=lambda _, source, target: "/star/" in target
    ):
        with pytest.raises(StageError, match="stage 'refresh star' failed"):
            apply_incremental_batch(batch, *layouts, f"{tmp_path}/reports")
    with pytest.raises(IncompleteWarehouseError):
        open_warehouse(spark, layouts[1])

    comparison = apply_incremental_batch(
        batch, *layouts, f"{tmp_path}/reports"
    ).collect()
    assert [(row.only_star, row.only_snowflake) for row in comparison] == [(0, 0)] * 5
    assert all(min(row.star_time_ms, row.snowflake_time_ms) > 0 for row in comparison)
    source_tables["sales_facts"].append(make_sale_row(7, customer=4))
    source_tables["customers"][1] = (4, "C4", None, None, 9, None)
    source_tables["cities"].append((9, "Ivy", 2))
    for layout, location in zip((SNOWFLAKE, STAR), layouts):
        actual = open_warehouse(spark, location)
        expected = build_layout(spark, layout, make_table_dfs(spark, source_tables))
        for name in ("dim_customer", "dim_salesperson", "sales_facts"):
            assert_rows_equal(actual[name], collect_rows(expected[name]))


def test_erase_removes_name_from_all_files_after_retry(spark, layouts, tmp_path):
    make_df(spark, "customer_id long", [(2,), (2,), (99,), (None,)]).write.parquet(
        f"{tmp_path}/ids"
    )
    command = ["erase", f"{tmp_path}/ids", *layouts]
    with inject_failure(files, "move"), pytest.raises(
        OSError, match="stopped on purpose"
    ):
        main(command)
    assert main(command) == 0

    rows = [
        row
        for file in list_data_files(tmp_path)
        for row in pq.read_table(file).to_pylist()
    ]
    names = [row["customer_name"] for row in rows if "customer_name" in row]
    assert sorted(names) == ["C1", "C1", "C3", "C3", "erased", "erased"]
    files_before = list_data_files(tmp_path)
    assert main(command) == 0 and list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("write_note", lambda _, path, text: path.endswith("_TARGET")),
        ("write_note", lambda _, path, text: path.endswith("_MOVING")),
        ("move", lambda _, source, target: "part-00001" in source),
        ("write_note", lambda _, path, text: path.endswith("_compacted")),
    ],
)
def test_compaction_preserves_rows_after_failure_at_any_step(
    spark, tmp_path, step, when
):
    sales = [make_sale_row(n // 2, time_id=n // 2 % 50 or None) for n in range(600)]
    for n in range(12):
        write_parquet_file(
            tmp_path / "sales_facts.parquet" / f"{n}.parquet", SALES, sales[n::12]
        )
    target_file_bytes = (
        sum(file.stat().st_size for file in list_data_files(tmp_path)) // 3 + 1
    )
    with inject_failure(files, step, when), pytest.raises(
        OSError, match="stopped on purpose"
    ):
        compact_sales(spark, str(tmp_path), target_file_bytes)
    compact_sales(spark, str(tmp_path), target_file_bytes)

    assert_rows_equal(read_table(spark, str(tmp_path), SALES), sales)
    compacted_files = list_data_files(tmp_path / "sales_facts.parquet")
    time_ids = pq.read_table(sorted(compacted_files))["time_id"].drop_null().to_pylist()
    assert len(compacted_files) <= 3 and time_ids == sorted(time_ids)

    rerun_report = compact_sales(spark, str(tmp_path), target_file_bytes).first()
    assert (rerun_report.rewritten, rerun_report.bytes_after) == (
        False,
        sum(f.stat().st_size for f in compacted_files),
    )
    assert list_data_files(tmp_path / "sales_facts.parquet") == compacted_files
    assert read_table(spark, str(tmp_path), COMPACTION_LOG).count() == 2
