"""Tests for the CLI, from source generation through reporting."""

import pytest

from salesmart.cli import main
from salesmart.model import SALES
from salesmart.sources.csv import write_csv_sources
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import make_table_dfs, collect_rows, write_parquet_file


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    assert (
        main(
            [
                "generate",
                f"{base_dir}/csv",
                "--sales",
                "2000",
                "--first-day",
                "2023-01-01",
            ]
        )
        == 0
    )
    assert main(["load", "snowflake", f"{base_dir}/csv", f"{base_dir}/snowflake"]) == 0
    assert main(["derive-star", f"{base_dir}/snowflake", f"{base_dir}/star"]) == 0
    return base_dir


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_and_read(*argv, status=0):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        assert main([*map(str, argv), "--output", output_path]) == status
        return collect_rows(spark.read.parquet(output_path))

    return run_and_read


def test_reports_match_across_layouts_on_generated_data(run, home):
    assert len(run("report", "top_products", home / "star")) == 10
    assert len(run("report", "top_products", home / "star", "--n", 3)) == 3
    assert {row[3:] for row in run("compare", home / "star", home / "snowflake")} == {
        (0, 0)
    }


def test_summarize_matches_equivalent_sql(run, home):
    options = "--by quarter --measures transaction_count --where year 2024 --where weekday 6 7"
    options += " --above transaction_count 1 --order-by transaction_count:desc quarter --limit 2"
    sql = """
        SELECT quarter, count(*) AS n FROM sales_facts JOIN dim_time USING (time_id)
        WHERE year = 2024 AND weekday > 5 GROUP BY quarter ORDER BY n DESC, quarter LIMIT 2
    """
    assert run("summarize", home / "star", *options.split()) == run(
        "sql", home / "snowflake", sql
    )


def test_describe_prints_schema(home, capsys):
    assert main(["describe", f"{home}/star"]) == 0
    assert "decimal(18,2)" in capsys.readouterr().out


def test_check_fails_on_dirty_data_and_passes_after_validated_load(
    spark, run, tmp_path
):
    dirty_tables = make_sample_tables() | {
        "sales_facts": [make_sale_row(1), make_sale_row(2, customer=99)]
    }
    write_csv_sources(spark, make_table_dfs(spark, dirty_tables), f"{tmp_path}/csv")

    run("load", "snowflake", tmp_path / "csv", tmp_path / "warehouse")
    violations = [
        row for row in run("check", tmp_path / "warehouse", status=1) if row[-1]
    ]
    assert violations == [("sales_facts", "foreign_key", "customer_id", 1)]

    run("load-validated", tmp_path / "csv", tmp_path / "warehouse")
    run("check", tmp_path / "warehouse", status=0)


def test_pipeline_output_supports_incremental_load_and_compaction(run, tmp_path):
    assert {row[3:] for row in run("cycle", tmp_path, "--sales", 100)} == {(0, 0)}
    write_parquet_file(
        tmp_path / "monday" / "sales_facts.parquet", SALES, [make_sale_row(101)]
    )
    layout_dirs = tmp_path / "snowflake", tmp_path / "star"
    comparison = run("deliver", tmp_path / "monday", *layout_dirs, tmp_path / "reports")
    assert {row[3:5] for row in comparison} == {(0, 0)}
    assert [row[1] for row in run("compact", tmp_path / "star")] == [True]
    assert ("sales_facts", 101, 0, 0, False) in run("refresh-star", *layout_dirs)


def test_predefined_query_runs_by_name(run, sample_dir):
    assert len(run("query", "monthly_trend_star", sample_dir)) == 12


def test_stream_processes_only_new_files(run, home, tmp_path):
    for batch_number in (1, 2):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_number}.parquet",
            SALES,
            [make_sale_row(batch_number)],
        )
        path_args = [
            tmp_path / "inbox",
            tmp_path / "live",
            "--warehouse",
            home / "star",
        ]
        assert [row[1:3] for row in run("stream", "sales_by_region", *path_args)] == [
            (10 * batch_number, batch_number)
        ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("compare {0}/snowflake {0}/star", "holds a snowflake, not a star"),
        ("report top_products {0}/nowhere", "holds no finished load"),
        ("report top_products {0}/star --year 2024", "does not take year"),
        ("query profit {0}", "there is no query profit"),
        ("summarize {0}/star --by region_name", "region_name is ambiguous"),
        ("stream daily_sales {0}/inbox {0}/live", "needs --warehouse"),
        ("cycle {0} --sources {0}/sources/", "its own input"),
        ("describe {0}/star --output {0}", "already exists"),
    ],
)
def test_invalid_command_exits_with_error_message(home, capsys, command, complaint):
    assert main(command.format(home).split()) == 2
    assert complaint in capsys.readouterr().err
