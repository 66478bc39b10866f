"""Tests for the end-to-end pipeline, validated loads, layout conversion and warehouse sampling."""

import json
from collections import Counter

import pytest

from salesmart.generation.tables import DatasetSpec
from salesmart.loading import queries
from salesmart.loading.cycle import StageError, run_pipeline
from salesmart.loading.layouts import load_star_from_snowflake
from salesmart.loading.reshape import write_sample
from salesmart.loading.validated import load_snowflake_validated
from salesmart.model import SOURCES, STAR
from salesmart.plans.reports import REPORTS
from salesmart.quality.constraints import check_constraints
from salesmart.sources.catalog import open_warehouse, save_warehouse
from salesmart.sources.parquet import read_sources, snowflake_views, star_views
from tests.datasets import make_edge_case_tables, make_sale_row, make_sample_tables
from tests.support import assert_rows_equal, make_table_dfs, collect_rows


def test_pipeline_rerun_overwrites_all_outputs(spark, tmp_path):
    first_run = run_pipeline(spark, DatasetSpec(sales=300), str(tmp_path))
    assert first_run.warehouses["snowflake"].facts.count() == 300

    second_run = run_pipeline(
        spark, make_table_dfs(spark, make_sample_tables()), str(tmp_path)
    )
    for layout, warehouse in second_run.warehouses.items():
        assert_rows_equal(warehouse.facts, make_sample_tables()["sales_facts"])
        assert [df.count() for df in second_run.reports[layout].values()] == [
            2,
            3,
            3,
            2,
            1,
        ]
    comparison_df = spark.read.parquet(f"{tmp_path}/comparison.parquet")
    assert_rows_equal(
        comparison_df, [(name, n, n, 0, 0) for name, n in zip(REPORTS, [2, 3, 3, 2, 1])]
    )


def test_pipeline_fails_fast_and_reports_failed_stage(spark, tmp_path):
    (tmp_path / "snowflake").write_text("a file where the folder should go")
    with pytest.raises(StageError, match="stage 'load snowflake' failed"):
        run_pipeline(spark, make_table_dfs(spark, make_sample_tables()), str(tmp_path))
    assert open_warehouse(spark, f"{tmp_path}/star").facts.count() == 6
    assert not (tmp_path / "reports").exists()


def test_layout_results_match_on_generated_data(spark, awkward_dir):
    results = queries.generated_warehouse_end_to_end(spark, awkward_dir).collect()
    assert [row.result_count for row in results][1:4] == [10, 12, 20]
    sales_count = len(make_edge_case_tables()["sales_facts"])
    assert [(row.source_sales, row.differing_rows) for row in results] == [
        (sales_count, 0)
    ] * 5


def test_derived_star_matches_direct_build_without_modifying_snowflake(
    spark, awkward_dir, tmp_path
):
    def get_snowflake_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "snowflake").rglob("*")
        }

    save_warehouse(snowflake_views(spark, awkward_dir), f"{tmp_path}/snowflake")
    mtimes_before = get_snowflake_mtimes()
    star = load_star_from_snowflake(spark, f"{tmp_path}/snowflake", f"{tmp_path}/star")
    for table in STAR:
        assert_rows_equal(
            star[table.name], collect_rows(star_views(spark, awkward_dir)[table.name])
        )
    assert get_snowflake_mtimes() == mtimes_before


def test_validated_load_quarantines_invalid_rows_with_reason(spark, tmp_path):
    tables = make_sample_tables()
    tables["categories"] = [
        (1, "Tools"),
        (2, "Tools"),
        (3, "tools"),
        (4, None),
        (5, ""),
    ]
    tables["sales_facts"] = [
        *[make_sale_row(1)] * 3,
        *[make_sale_row(2, customer=None)] * 2,
        make_sale_row(3, product=3),
        make_sale_row(4, quantity=1),
        make_sale_row(4, quantity=2),
    ]
    target_dir = str(tmp_path)
    quarantine_path = f"{tmp_path}/quarantine.parquet"
    counts_df = load_snowflake_validated(
        spark, make_table_dfs(spark, tables), target_dir
    )

    rejected_counts = Counter(
        (row.table_name, next(iter(json.loads(row.record).values())), row.outcome)
        for row in spark.read.parquet(quarantine_path).collect()
    )
    assert rejected_counts == {
        ("categories", 2, "duplicate_name"): 1,
        ("categories", 4, "null_value"): 1,
        ("subcategories", 2, "orphan"): 1,
        ("products", 3, "orphan"): 1,
        ("sales_facts", 1, "repeated"): 2,
        ("sales_facts", 2, "repeated"): 1,
        ("sales_facts", 2, "null_value"): 1,
        ("sales_facts", 3, "orphan"): 1,
        ("sales_facts", 4, "duplicate_key"): 2,
    }
    totals_df = counts_df.groupBy("table_name").sum("row_count")
    assert_rows_equal(totals_df, [(name, len(rows)) for name, rows in tables.items()])
    warehouse = open_warehouse(spark, target_dir)
    assert collect_rows(warehouse.facts) == [make_sale_row(1)]
    assert collect_rows(check_constraints(warehouse).where("violations > 0")) == []


def test_normalization_assigns_one_surrogate_key_per_hierarchy_path(
    spark, awkward_dir, as_if_large
):
    name_cols = ["country_name", "region_name", "city_name"]
    result_df = queries.snowflake_from_star(spark, awkward_dir)
    denormalized_df = star_views(spark, awkward_dir)["dim_customer"]
    assert_rows_equal(
        result_df.select("customer_id", *name_cols),
        collect_rows(denormalized_df.select("customer_id", *name_cols)),
    )

    customers = result_df.collect()
    for depth, key in enumerate(["country_id", "region_id", "city_id"], start=1):
        id_path_pairs = {
            (row[key], tuple(row[column] for column in name_cols[:depth]))
            for row in customers
        }
        ids, hierarchy_paths = zip(*id_path_pairs)
        assert (
            len(set(ids) - {None})
            == len(set(hierarchy_paths))
            == len(id_path_pairs)
            > 1
        )


def test_sample_contains_exactly_the_referenced_dimension_rows(spark, tmp_path):
    input_tables = make_edge_case_tables()
    sampled_dfs = write_sample(
        spark,
        make_table_dfs(spark, input_tables),
        str(tmp_path),
        fraction=0.004,
        seed=1,
    )
    sampled_rows = {name: df.collect() for name, df in sampled_dfs.items()}
    assert 0 < len(sampled_rows["sales_facts"]) and len(
        sampled_rows["customers"]
    ) < len(input_tables["customers"])
    for table in SOURCES.tables[:-1]:
        child_tables = [
            child for child in SOURCES if table.key in SOURCES.foreign_keys(child)
        ]
        referenced_keys = {
            row[table.key] for child in child_tables for row in sampled_rows[child.name]
        }
        assert_rows_equal(
            sampled_dfs[table.name],
            [row for row in input_tables[table.name] if row[0] in referenced_keys],
        )


def test_sample_depends_only_on_seed_and_sale_ids(spark, awkward_dir, tmp_path):
    sampled_rows = collect_rows(queries.sample_warehouse(spark, awkward_dir))
    assert 200 < len(sampled_rows) == len(set(sampled_rows)) < 300
    assert set(sampled_rows) <= set(make_edge_case_tables()["sales_facts"])

    sources = dict(read_sources(spark, awkward_dir))
    sources["sales_facts"] = (
        sources["sales_facts"].union(sources["sales_facts"]).repartition(7)
    )
    assert_rows_equal(
        write_sample(spark, sources, str(tmp_path), 0.1, seed=42)["sales_facts"],
        sampled_rows,
    )
