"""Test helpers for building small warehouses and comparing results."""

import datetime
import math
import re
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.crosscheck import crosscheck_sql
from tallymart.schemas import SCHEMAS
from tallymart.sources.warehouse import Table

INPUT_TABLES = (
    "raw_sales",
    "export_lines",
    "fact_sales",
    "dim_customers",
    "dim_products",
    "dim_salesperson",
    "dim_dates",
    "dim_locations",
    "product_costs",
    "product_offers",
    "slicer_selections",
)
# Jobs that read a directory of CSV exports instead of warehouse tables.
EXPORT_FOLDER_JOBS = {
    "import_export_files",
    "import_and_clean",
    "validate_export_folder",
}


def day(text):
    return datetime.date.fromisoformat(text)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Decimals, dates and timestamps may be strings."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    columns = [
        [_coerce_value(record.get(f.name), f.type) for record in records]
        for f in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_warehouse(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.pop(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    assert not tables
    return str(data_dir)


def raw_sale(order_id, **values):
    """Return a valid synthetic ``raw_sales`` record, with ``values`` overriding the defaults."""
    return {
        "order_id": order_id,
        "order_date": "05-01-2024",
        "delivery_date": "09-01-2024",
        "customer_id": "C1",
        "customer_name": "Customer One",
        "city": "Ashford",
        "state": "Kent",
        "region": "South",
        "product_id": "P1",
        "product_name": "Product One",
        "category": "Toys",
        "sub_category": "Kites",
        "salesperson_id": "S1",
        "salesperson_name": "Seller One",
        "order_quantity": 2,
        "unit_price": "10.00",
        "total_price": "20.00",
        "discount": "0.10",
        "payment_method": "Card",
        "return_status": "Not Returned",
        "loaded_at": "2024-01-10 08:00",
    } | values


def fact_sale(order_id, **values):
    """Return a synthetic ``fact_sales`` record, with ``values`` overriding the defaults."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "salesperson_id": "S1",
        "date_id": 1,
        "order_quantity": 2,
        "total_price": "20.00",
        "discount": "0.10",
        "return_status": "Not Returned",
    } | values


def date_row(date_id, order_date, delivery_date=None):
    parsed_date = day(order_date) if isinstance(order_date, str) else order_date
    return (
        date_id,
        parsed_date,
        delivery_date,
        parsed_date.year,
        parsed_date.month,
        (parsed_date.month + 2) // 3,
    )


def rows_of(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort tuples by their non-float columns so that rounding errors cannot affect the order."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]

    return sorted(rows, key=sort_key)


def query(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    """Assert that columns, types and rows match the DuckDB query, with a tolerance for floats."""
    actual = result.toArrow()
    expected = query(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_crosschecks(result, data_dir, query_name):
    assert_matches_sql(result, data_dir, crosscheck_sql(query_name))


def get_physical_plan(result):
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def snapshot_files(directory):
    """Map each file under ``directory`` to its contents so that tests can detect changes."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scans_for_writes(spark):
    """Count scans per table across the physical plans of all Parquet writes in the block."""
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        with patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=original_write
        ) as mock_write:
            yield scan_counts
        plans = "".join(
            get_physical_plan(call.args[0]._df) for call in mock_write.call_args_list
        )
    scan_counts.update(
        re.findall(r"Location: [^]]*?/(\w+)(?:\.parquet|/\d{8}-)", plans)
    )


class SimulatedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping_at(table_name, label=""):
    """Fail a write to the table, leaving no ``_SUCCESS`` marker, and expect the block to raise."""
    original_write = Table._write

    def failing_write(table, mode, df, write_label, metadata):
        write_result = original_write(table, mode, df, write_label, metadata)
        if table.name == table_name and write_label.startswith(label):
            Path(table.history()[-1].path, "_SUCCESS").unlink()
            raise SimulatedFailure("planned stop")
        return write_result

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _coerce_value(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.datetime.fromisoformat(value).replace(tzinfo=datetime.UTC)
    return value
