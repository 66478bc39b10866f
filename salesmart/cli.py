"""Generate, load, check and report on a sales warehouse."""

from __future__ import annotations

import dataclasses
import inspect
import logging
import sys
from argparse import SUPPRESS, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from salesmart.comparison.benchmark import benchmark_layouts
from salesmart.comparison.equivalence import compare_layouts
from salesmart.generation.tables import DatasetSpec, generate_csv_sources
from salesmart.loading.cycle import run_pipeline
from salesmart.loading.layouts import (
    load_from_csv,
    build_load_report,
    load_star_from_snowflake,
)
from salesmart.loading.validated import load_snowflake_validated
from salesmart.maintenance.compaction import TARGET_FILE_BYTES, compact_sales
from salesmart.maintenance.delivery import IncrementalBatch, apply_incremental_batch
from salesmart.maintenance.erasure import erase_pii
from salesmart.maintenance.history import CUSTOMER_HISTORY
from salesmart.maintenance.star import refresh_star
from salesmart.model import CUSTOMER, LAYOUTS, SNOWFLAKE, STAR
from salesmart.operators.frames import row_counts
from salesmart.plans.measures import MEASURES
from salesmart.plans.reports import REPORTS
from salesmart.plans.summarize import summarize
from salesmart.quality.constraints import check_constraints
from salesmart.queries import QUERIES
from salesmart.session import build_session
from salesmart.sources.catalog import (
    IncompleteWarehouseError,
    data_dictionary,
    open_warehouse,
)
from salesmart.sources.csv import read_csv_sources
from salesmart.sources.files import exists, qualify_path
from salesmart.sources.scratch import materialize
from salesmart.streaming import reports as live
from salesmart.streaming.customers import CustomerDimensionStream
from salesmart.streaming.ingest import FactIngest
from salesmart.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]

_REPORT_OPTIONS = {
    "n": {"type": int, "help": "the length of a top list"},
    "year": {"type": int, "help": "the year of monthly_trend"},
    "years": {
        "type": int,
        "nargs": "+",
        "help": "the years of category_region_quarter",
    },
    "min_sales": {
        "type": Decimal,
        "help": "the revenue floor of category_region_quarter",
    },
}

_STREAMS = {
    "fact_ingest": FactIngest,
    "customer_dimension": CustomerDimensionStream,
    "sales_by_region": live.SalesByRegionStream,
    "top_products": live.TopProductsStream,
    "daily_sales": live.DailySalesStream,
    "weekly_timings": live.WeeklyTimingsStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, 1 for a failed check and 2 for an invalid request."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        return args.command(build_session(), args) or 0
    except (
        ValueError,
        FileExistsError,
        IncompleteWarehouseError,
        AnalysisException,
    ) as error:
        print(f"salesmart: {error}", file=sys.stderr)
        return 2


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate the ten source tables as CSV."""
    _write_or_show(
        row_counts(generate_csv_sources(spark, _build_dataset_spec(args), args.target)),
        args,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a warehouse layout from the CSV sources, overwriting any previous load."""
    warehouse = load_from_csv(
        spark, LAYOUTS[args.layout], args.sources, args.target, args.database
    )
    _write_or_show(
        build_load_report(warehouse, read_csv_sources(spark, args.sources)), args
    )


def _load_validated(spark: SparkSession, args: Namespace) -> None:
    """Load the snowflake schema from CSV sources, quarantining rows that violate a constraint."""
    sources = read_csv_sources(spark, args.sources)
    _write_or_show(
        load_snowflake_validated(spark, sources, args.target, args.database), args
    )


def _derive_star(spark: SparkSession, args: Namespace) -> None:
    """Denormalize a stored snowflake schema and write it as a star schema."""
    star = load_star_from_snowflake(spark, args.snowflake, args.target, args.database)
    _write_or_show(row_counts(star.tables), args)


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Write or generate the sources, load both layouts, run all reports and compare them."""
    sources_output_path = qualify_path(spark, f"{args.target}/sources")
    if args.sources and qualify_path(spark, args.sources) == sources_output_path:
        raise ValueError(f"the cycle would write over its own input in {args.sources}")
    sources = (
        read_csv_sources(spark, args.sources)
        if args.sources
        else _build_dataset_spec(args)
    )
    _write_or_show(run_pipeline(spark, sources, args.target).comparison, args)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Apply an incremental batch of sales, customer and geography updates to both layouts."""
    if not exists(spark, args.delivery):
        raise ValueError(f"there is no delivery in {args.delivery}")
    batch = IncrementalBatch.read(spark, args.delivery)
    _write_or_show(
        apply_incremental_batch(batch, args.snowflake, args.star, args.reports), args
    )


def _refresh_star(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the star schema tables that are out of sync with the snowflake schema."""
    _write_or_show(refresh_star(spark, args.snowflake, args.star), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table's files and sort its rows by day."""
    _write_or_show(compact_sales(spark, args.warehouse, args.file_bytes), args)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the name and contact details for each customer_id listed in a Parquet table."""
    tables = [
        (getattr(args, name), LAYOUTS[name].table(CUSTOMER.table)) for name in LAYOUTS
    ]
    tables += [(history_dir, CUSTOMER_HISTORY) for history_dir in args.history]
    erase_pii(spark.read.parquet(args.ids), tables)


def _describe(spark: SparkSession, args: Namespace) -> None:
    """List the columns of a stored layout."""
    _write_or_show(
        data_dictionary(spark, [open_warehouse(spark, args.warehouse)]), args
    )


def _check(spark: SparkSession, args: Namespace) -> int:
    """Count the violations of every constraint; exit with status 1 if there are any."""
    results = materialize(check_constraints(open_warehouse(spark, args.warehouse)))
    _write_or_show(results.orderBy(desc("violations"), *results.columns), args)
    return 0 if results.where(col("violations") > 0).isEmpty() else 1


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report on a stored layout."""
    report = REPORTS[args.name]
    report_kwargs = {
        name: getattr(args, name) for name in _REPORT_OPTIONS if name in args
    }
    if (
        unsupported := report_kwargs.keys()
        - inspect.signature(report).parameters.keys()
    ):
        raise ValueError(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    _write_or_show(report(open_warehouse(spark, args.warehouse), **report_kwargs), args)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the sales in a stored layout by the given attributes."""
    sort_specs = [spec.partition(":") for spec in args.order_by]
    report = summarize(
        open_warehouse(spark, args.warehouse),
        by=args.by,
        measures=args.measures,
        where={attribute: values for attribute, *values in args.where},
        above={measure: Decimal(threshold) for measure, threshold in args.above},
        order_by=[
            desc(column) if direction == "desc" else column
            for column, _, direction in sort_specs
        ],
        limit=args.limit,
    )
    _write_or_show(report, args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on a stored layout."""
    _write_or_show(open_warehouse(spark, args.warehouse).sql(args.text), args)


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare report results between the star and snowflake layouts."""
    _write_or_show(compare_layouts(*_open_layouts(spark, args)), args)


def _benchmark(spark: SparkSession, args: Namespace) -> None:
    """Benchmark the reports on both layouts, append the runs to a log and summarize it."""
    star, snowflake = _open_layouts(spark, args)
    benchmark = benchmark_layouts(
        star, snowflake, args.log, args.repeats, args.warm_ups
    )
    _write_or_show(benchmark.runs.drop("star_preview", "snowflake_preview"), args)
    benchmark.summary.show(vertical=True)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from new Parquet files in a directory."""
    job_class = _STREAMS[args.name]
    if job_class is live.WeeklyTimingsStream:
        job = job_class(spark, args.target)
    elif args.warehouse:
        layout = SNOWFLAKE if job_class is CustomerDimensionStream else None
        job = job_class(open_warehouse(spark, args.warehouse, layout), args.target)
    else:
        raise ValueError(f"the {args.name} stream needs --warehouse")
    job.start(args.inbox, interval=args.interval).awaitTermination()
    _write_or_show(job.read(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet source tables."""
    if args.name not in QUERIES:
        raise ValueError(
            f"there is no query {args.name}; 'salesmart query --help' lists them"
        )
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _open_layouts(spark: SparkSession, args: Namespace) -> tuple[Warehouse, Warehouse]:
    return open_warehouse(spark, args.star, STAR), open_warehouse(
        spark, args.snowflake, SNOWFLAKE
    )


def _build_dataset_spec(args: Namespace) -> DatasetSpec:
    return DatasetSpec(
        **{f.name: getattr(args, f.name) for f in dataclasses.fields(DatasetSpec)}
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, /, *positionals: str, **choices: Sequence[str]
    ):
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            options = choices.get(positional)
            help_text = options and f"one of: {', '.join(options)}"
            sub.add_argument(
                positional, choices=options, metavar=positional, help=help_text
            )
        sub.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        sub.add_argument(
            "--show", type=int, default=100, help="rows to print without --output"
        )
        return sub

    _add_write_commands(add_command)
    _add_update_commands(add_command)
    _add_read_commands(add_command)
    return parser


def _add_write_commands(add_command: Callable[..., ArgumentParser]) -> None:
    generate_parser = add_command("generate", _generate, "target")
    cycle_parser = add_command("cycle", _cycle, "target")
    cycle_parser.add_argument(
        "--sources", help="use these CSV sources instead of generating some"
    )
    for sub in (generate_parser, cycle_parser):
        for field in dataclasses.fields(DatasetSpec):
            parse = date.fromisoformat if isinstance(field.default, date) else int
            option = f"--{field.name.replace('_', '-')}"
            sub.add_argument(
                option, type=parse, default=field.default, help="default: %(default)s"
            )

    load_parsers = [
        add_command("load", _load, "layout", "sources", "target", layout=list(LAYOUTS)),
        add_command("load-validated", _load_validated, "sources", "target"),
        add_command("derive-star", _derive_star, "snowflake", "target"),
    ]
    for sub in load_parsers:
        sub.add_argument(
            "--database", help="the catalog database that lists the tables"
        )

    sub = add_command("stream", _stream, "name", "inbox", "target", name=list(_STREAMS))
    sub.add_argument(
        "--warehouse", help="the stored layout whose dimensions the stream looks up"
    )
    sub.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" for example'
    )


def _add_update_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("deliver", _deliver, "delivery", "snowflake", "star", "reports")
    add_command("refresh-star", _refresh_star, "snowflake", "star")
    sub = add_command("compact", _compact, "warehouse")
    sub.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim for"
    )
    sub = add_command("erase", _erase, "ids", "snowflake", "star")
    sub.add_argument(
        "--history", nargs="+", default=[], help="folders with a customer history"
    )


def _add_read_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("describe", _describe, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("sql", _sql, "warehouse", "text")

    sub = add_command("report", _report, "name", "warehouse", name=list(REPORTS))
    for name, option_kwargs in _REPORT_OPTIONS.items():
        sub.add_argument(
            f"--{name.replace('_', '-')}", default=SUPPRESS, **option_kwargs
        )

    sub = add_command("summarize", _summarize, "warehouse")
    sub.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    sub.add_argument(
        "--measures", nargs="+", default=["total_sales"], choices=list(MEASURES)
    )
    sub.add_argument(
        "--where", nargs="+", action="append", default=[], help="attribute, values"
    )
    sub.add_argument(
        "--above", nargs=2, action="append", default=[], metavar=("MEASURE", "FLOOR")
    )
    sub.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN[:desc]")
    sub.add_argument("--limit", type=int)

    add_command("compare", _compare, "star", "snowflake")
    sub = add_command("benchmark", _benchmark, "star", "snowflake", "log")
    sub.add_argument(
        "--repeats", type=int, default=3, help="timed passes (default: %(default)s)"
    )
    sub.add_argument(
        "--warm-ups", type=int, default=2, help="passes before (default: %(default)s)"
    )

    sub = add_command("query", _query, "name", "tables")
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
