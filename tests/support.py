"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import inspect
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.model import CUSTOMER_UPDATES, GEOGRAPHY_UPDATES, QUERY_TIMINGS, SOURCES

TABLES = {
    t.name: t for t in (*SOURCES, CUSTOMER_UPDATES, GEOGRAPHY_UPDATES, QUERY_TIMINGS)
}

# Disable automatic broadcast joins and partition coalescing to plan small tables like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# With only eight tiny partitions, treat any above 1.5x the median size as skewed.
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@contextmanager
def overridden(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_failure(target, name, when=lambda *args: True):
    """Return a patch that makes a function raise ``OSError`` for calls matching ``when``."""
    original = getattr(target, name)

    def call_or_raise(*args):
        if when(*args):
            raise OSError("stopped on purpose")
        return original(*args)

    return mock.patch.object(target, name, call_or_raise)


def _to_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a table definition or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_table_dfs(spark, tables):
    return {name: make_df(spark, TABLES[name], rows) for name, rows in tables.items()}


def write_parquet_file(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet" / "rows.parquet", TABLES[name], rows
        )
    return str(output_dir)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected, ordered=False):
    """Compare a DataFrame with tuples: floats within a relative tolerance, other values exactly."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def to_approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == to_approx_row(expected_row)


def find_reference_sql_file(query):
    """Return the path to a predefined query's reference DuckDB SQL. The file may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def run_duckdb_sql(sql, data_dir, tables=TABLES):
    """Run DuckDB SQL on the tables in ``data_dir``; return (column name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        type_names = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(result.columns, type_names)
        ]
        return columns, result.fetchall()


def assert_matches_sql(spark, query, data_dir, tables=TABLES):
    """Check schema and rows against the reference SQL, and row order if it ends in an ORDER BY."""
    sql = find_reference_sql_file(query).read_text()
    columns, expected = run_duckdb_sql(sql, data_dir, tables)
    result = query(spark, data_dir)
    assert result.dtypes == columns
    assert_rows_equal(result, expected, ordered="\nORDER BY" in sql)


def get_final_plan(df):
    """Execute a DataFrame and return its final adaptive physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_scanned_rows(df, table):
    """Execute a DataFrame and return the total rows output by the file scans of ``table``."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "FileSourceScanExec" and table in str(
            node.relation().location().rootPaths()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def capture_executed_plans(spark, job):
    """Call ``job``, execute its DataFrame and return the final plans of all queries run, as text."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job().write.format("noop").mode("append").save()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    graphs = (
        status_store.planGraph(n).allNodes()
        for n in execution_ids
        if status_store.execution(n).isDefined()
    )
    return "\n".join(
        nodes.apply(i).desc() for nodes in graphs for i in range(nodes.size())
    )


def count_scans(plans, path_suffix):
    """Count file scans in ``capture_executed_plans`` output whose path ends with ``path_suffix``."""
    return len(re.findall(rf"FileScan [^\n]*{re.escape(path_suffix)}\]", plans))


def assert_skew_join_applied(spark, job, join_keys):
    with overridden(spark, LARGE_DATA_CONF | _SKEW_JOIN_CONF):
        plans = capture_executed_plans(spark, job)
    assert [
        key
        for key in join_keys
        if not re.search(rf"Join\(skew=true\) \[({key})", plans)
    ] == []
