"""Tests for lossless CSV round trips, column matching by header and schema validation.

The malformed files are synthetic test data.
"""

import gzip
import itertools
from datetime import date
from decimal import Decimal

import pytest

from salesmart.loading.layouts import load_from_csv
from salesmart.model import (
    COUNTRIES,
    CUSTOMERS,
    LAYOUTS,
    PRODUCTS,
    SALES_PEOPLE,
    SOURCES,
)
from salesmart.sources.csv import read_csv, write_csv, write_csv_sources
from salesmart.sources.parquet import read_sources
from tests.datasets import make_edge_case_tables, make_sample_tables
from tests.support import assert_rows_equal, make_df, make_table_dfs, collect_rows

PRODUCT_HEADER = "product_id,product_name,product_code,subcategory_id,unit_price\n"


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(table, text):
        (tmp_path / "table.csv").write_bytes(text.encode())
        return collect_rows(read_csv(spark, f"{tmp_path}/table.csv", table))

    return write_and_read


def test_round_trip_preserves_all_source_tables(spark, awkward_dir, tmp_path):
    written_dfs = write_csv_sources(
        spark, read_sources(spark, awkward_dir), str(tmp_path)
    )
    for table in SOURCES:
        assert written_dfs[table.name].schema == table.schema
        assert_rows_equal(written_dfs[table.name], make_edge_case_tables()[table.name])


def test_round_trip_preserves_special_characters_in_any_column(spark, tmp_path):
    special_chars = ["", *'",\\\n\r \t\0#a\ufeff\uffff\x85']
    texts = sorted(
        {"".join(chars) for chars in itertools.product(special_chars, repeat=3)}
    )
    customers = [(n, text, None, text, n, date.min) for n, text in enumerate(texts)]
    for table, rows in [(COUNTRIES, list(enumerate(texts))), (CUSTOMERS, customers)]:
        path = write_csv(make_df(spark, table, rows), str(tmp_path), "table")
        assert_rows_equal(read_csv(spark, path, table), rows)


def test_round_trip_preserves_extreme_numbers_and_dates(spark, tmp_path):
    tables = {
        PRODUCTS: [
            (2**63 - 1, None, None, -(2**63), Decimal("-9999999999.99")),
            (None,) * 5,
        ],
        SALES_PEOPLE: [(1, "a", date.max, 1), (2, "b", date(1582, 10, 10), 1)],
    }
    for table, rows in tables.items():
        path = write_csv(make_df(spark, table, rows), str(tmp_path), "table")
        assert_rows_equal(read_csv(spark, path, table), rows)


def test_writes_standard_csv_with_header(spark, tmp_path):
    rows = [(1, 'Мʼясо, "свіже"', date(2024, 2, 29), None), (2, "", None, 5)]
    write_csv(make_df(spark, SALES_PEOPLE, rows).coalesce(1), str(tmp_path), "sellers")
    (file,) = tmp_path.glob("sellers.csv/*.csv")
    assert file.read_text("utf-8").splitlines() == [
        "salesperson_id,salesperson_name,hire_date,region_id",
        '1,"Мʼясо, ""свіже""",2024-02-29,',
        '2,"",,5',
    ]


def test_reads_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "monday [1].csv").write_text("country_id,country_name\n1,7\n")
    (tmp_path / "100%.csv").write_text('"country_name",note,country_id\n8,ignored,2\n')
    (tmp_path / "late.csv.gz").write_bytes(
        gzip.compress(b"country_name,country_id\n9,3\n")
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), COUNTRIES), [(1, "7"), (2, "8"), (3, "9")]
    )


def test_reads_spreadsheet_export_and_normalizes_crlf_to_lf(read):
    text = (
        "\ufeff"
        + PRODUCT_HEADER.replace("\n", "\r\n")
        + '1,"two\r\nlines",007,2,4428.4\r\n'
    )
    assert read(PRODUCTS, text) == [(1, "two\nlines", "007", 2, Decimal("4428.40"))]


@pytest.mark.parametrize(
    "header", ["country_id", "country_id,country_name,country_name", "1,Aland"]
)
def test_rejects_header_with_missing_or_duplicate_columns(read, header):
    with pytest.raises(ValueError, match="country_name"):
        read(COUNTRIES, f"{header}\n")


@pytest.mark.parametrize(
    "record", ["x,a,b,1,10", "1.5,a,b,1,10", "1,a,b,1", "1,a,b,1,10,extra"]
)
def test_rejects_malformed_record(read, record):
    with pytest.raises(Exception, match="MALFORMED"):
        read(PRODUCTS, f"{PRODUCT_HEADER}{record}\n")


@pytest.mark.parametrize("price", ["1.005", '"1,5"', "10000000000", "ten", ".", '""'])
def test_rejects_invalid_price_instead_of_coercing(read, price):
    with pytest.raises(Exception, match="unit_price does not fit"):
        read(PRODUCTS, f"{PRODUCT_HEADER}1,a,b,1,{price}\n")


@pytest.mark.parametrize(
    "day", ["2023-02-29", "2023", "01.02.2023", "2023-01-01 and more"]
)
def test_rejects_invalid_or_non_iso_dates(read, day):
    with pytest.raises(Exception, match="MALFORMED|PARSE_DATETIME"):
        read(
            SALES_PEOPLE,
            f"salesperson_id,salesperson_name,hire_date,region_id\n1,a,{day},1\n",
        )


def test_count_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",".join(SALES_PEOPLE.columns) + "\n1,a,NOT-A-DATE,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), SALES_PEOPLE).where("region_id = 2").count()


@pytest.mark.parametrize(
    ("table", "record", "complaint"),
    [
        (PRODUCTS, "9,a,b,,ten", "does not fit"),
        (CUSTOMERS, "9,a,,,,NOT-A-DATE", "MALFORMED"),
    ],
)
def test_invalid_value_fails_both_loads_even_if_star_drops_the_row(
    spark, tmp_path, table, record, complaint
):
    write_csv_sources(spark, make_table_dfs(spark, make_sample_tables()), str(tmp_path))
    (tmp_path / f"{table.name}.csv/bad.csv").write_text(
        f"{','.join(table.columns)}\n{record}\n"
    )
    for name, layout in LAYOUTS.items():
        with pytest.raises(Exception, match=complaint):
            load_from_csv(spark, layout, str(tmp_path), f"{tmp_path}/{name}")


def test_header_must_be_first_line(read):
    with pytest.raises(Exception, match="header does not conform"):
        read(COUNTRIES, "1,Aland\ncountry_id,country_name\n")


def test_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_read_jobs(n_files):
        for n in range(n_files):
            (tmp_path / f"{n}.csv").write_text(f"country_id,country_name\n{n},a\n")
        jobs_before = spark._jsc.sc().dagScheduler().numTotalJobs()
        df = read_csv(spark, str(tmp_path), COUNTRIES)
        job_count = spark._jsc.sc().dagScheduler().numTotalJobs() - jobs_before
        assert df.count() == n_files
        return job_count

    assert count_read_jobs(40) == count_read_jobs(100) <= 3
