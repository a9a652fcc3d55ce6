"""Audits of a stored star schema: table schemas, keys, referential integrity and date mapping."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.functions.rows import all_of, any_of, explode_records
from tallymart.functions.text import standard_text
from tallymart.operators.counts import count_by_columns, count_table_rows
from tallymart.operators.joins import flag_unmatched, filter_by_keys
from tallymart.operators.repairs import select_null_rows, select_where
from tallymart.operators.shaping import coerce_schema, union_all, with_constants
from tallymart.schemas import (
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    SALE_KEY,
    SCHEMAS,
    STAR_TABLES,
    UNKNOWN,
    UNKNOWN_LOCATION,
)
from tallymart.session import run_concurrently
from tallymart.sources.scans import constant_rows
from tallymart.sources.warehouse import Tables, Warehouse

# The fact table is audited on order ID alone, since that is the key of the published table.
AUDITED_KEYS = {name: PRIMARY_KEYS[name][0] for name in STAR_TABLES}


class AuditCheck(NamedTuple):
    """A check on one table column, reported as one row of the audit summary."""

    check_name: str
    table_name: str
    column_name: str


CHECKS = (
    *(AuditCheck("null_key", name, key) for name, key in AUDITED_KEYS.items()),
    *(AuditCheck("duplicate_key", name, key) for name, key in AUDITED_KEYS.items()),
    *(AuditCheck("orphan", "fact_sales", key) for key in FOREIGN_KEYS),
    AuditCheck("undated", "fact_sales", "date_id"),
)


def compare_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each column's declared and stored type, using null where the column is absent."""
    records = []
    for name, df in tables.items():
        declared = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        stored = dict(df.dtypes)
        records += [
            {
                "table_name": name,
                "column_name": column,
                "declared_type": declared.get(column),
                "stored_type": stored.get(column),
                "conforms": declared.get(column) == stored.get(column),
            }
            for column in declared | stored
        ]
    return constant_rows(spark, records)


def find_key_violations(star: Tables) -> DataFrame:
    """Find null and duplicate keys in the five star schema tables, with a row count for each."""
    problem = (
        when(isnull("key_value"), "null_key")
        .otherwise("duplicate_key")
        .alias("problem")
    )
    return _find_invalid_keys(star).select(
        "table_name", "key_value", problem, "row_count"
    )


def find_orphan_references(star: Tables) -> DataFrame:
    """Return one row per sale and foreign key that is null or has no matching dimension row."""
    fact = star["fact_sales"]
    orphan_flags = {key: col(f"no_{key}") for key in FOREIGN_KEYS}
    flagged = flag_unmatched(
        fact, {key: star[name] for key, name in FOREIGN_KEYS.items()}
    )
    unmatched = flagged.filter(any_of(orphan_flags.values()))
    references = explode_records(
        {
            "column_name": key,
            "key_value": col(key).cast("string"),
            "orphaned": orphan_flags[key],
        }
        for key in FOREIGN_KEYS
    )
    return unmatched.select(*SALE_KEY, references).filter("orphaned").drop("orphaned")


def find_undated_sales(star: Tables) -> DataFrame:
    """Find sales whose date dimension row exists but has a null order date."""
    null_dates = star["dim_dates"].filter(isnull("order_date"))
    return filter_by_keys(
        star["fact_sales"].select(*SALE_KEY, "date_id"), null_dates, ["date_id"]
    )


def audit_findings(star: Tables) -> DataFrame:
    """Return each invalid key and sale with its failed check and ``finding_count`` contribution."""
    row_count = col("row_count")
    # A duplicated null key is reported by both checks.
    key_checks = explode_records(
        [
            {
                "check_name": "null_key",
                "finding_count": when(isnull("key_value"), row_count),
            },
            {"check_name": "duplicate_key", "finding_count": when(row_count > 1, 1)},
        ]
    )
    key_findings = (
        _find_invalid_keys(star)
        .select("*", key_checks)
        .filter(isnotnull("finding_count"))
    )
    orphaned = find_orphan_references(star).withColumn("check_name", lit("orphan"))
    undated = find_undated_sales(star).select(
        *SALE_KEY,
        lit("undated").alias("check_name"),
        lit("date_id").alias("column_name"),
        col("date_id").cast("string").alias("key_value"),
    )
    sale_findings = with_constants(
        orphaned.unionByName(undated), table_name="fact_sales", finding_count=1
    )
    return union_all([key_findings, sale_findings])


def audit_summary(star: Tables, findings: DataFrame) -> DataFrame:
    """Return the row count per table and the finding count per check, including zero counts."""
    row_counts = (
        with_constants(
            star[name].agg(count("*").alias("finding_count")),
            check_name="row_count",
            table_name=name,
            column_name=key,
        )
        for name, key in AUDITED_KEYS.items()
    )
    all_checks = constant_rows(
        findings.sparkSession, (check._asdict() for check in CHECKS)
    )
    total = zeroifnull(F.sum("finding_count")).alias("finding_count")
    return (
        union_all([all_checks, findings, *row_counts])
        .groupBy(*AuditCheck._fields)
        .agg(total)
    )


def write_audit(source: Warehouse, target: Warehouse, label: str = "") -> DataFrame:
    """Write ``audit_schemas``, ``audit_findings`` and ``audit_summary``, and return the summary.

    Findings never abort the audit: a column that is missing or has the wrong type is reported and
    coerced to the declared schema on a best-effort basis.
    """
    spark = source.spark
    stored = source.as_stored(*STAR_TABLES)
    star = {name: coerce_schema(df, SCHEMAS[name]) for name, df in stored.items()}
    findings, _ = run_concurrently(
        spark,
        lambda: target.table("audit_findings").replace(audit_findings(star), label),
        lambda: target.table("audit_schemas").replace(
            compare_schemas(spark, stored), label
        ),
    )
    return target.table("audit_summary").replace(audit_summary(star, findings), label)


def audit_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all star schema checks, write the findings, and return one count per check."""
    return write_audit(Warehouse(spark, data_dir), Warehouse(spark, output_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension table and in the fact table."""
    star = Warehouse(spark, data_dir)
    return count_table_rows({name: star[name] for name in STAR_TABLES})


def star_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the star schema, checking the fact table on order ID."""
    return find_key_violations(Warehouse(spark, data_dir))


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sale's customer, product, salesperson or date keys that have no dimension row."""
    return find_orphan_references(Warehouse(spark, data_dir))


def invalid_date_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that reference a date dimension row with a null order date."""
    return find_undated_sales(Warehouse(spark, data_dir))


def incomplete_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with a null city, state, country or region."""
    return select_null_rows(
        Warehouse(spark, data_dir)["dim_locations"], list(UNKNOWN_LOCATION)
    )


def conflicting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose location differs between ``dim_customers`` and ``dim_locations``.

    Returns one row per customer with the ``conflicts``, sale count and revenue. Reports use one
    location and ``enrich_locations`` uses the other, so the two attribute this revenue differently.
    Case, leading and trailing spaces, blanks and placeholder values are ignored.
    """
    star = Warehouse(spark, data_dir)
    location_columns = ("city", "state", "region")
    address_columns = [col(name).alias(f"address_{name}") for name in location_columns]
    addresses = star["dim_locations"].select("customer_id", *address_columns)

    def flag_conflict(name: str) -> Column:
        values = [standard_text(column) for column in (name, f"address_{name}")]
        both_known = all_of(~value.isin("", UNKNOWN.upper()) for value in values)
        return when(both_known & (values[0] != values[1]), name)

    customer_totals = (
        star["fact_sales"].groupBy("customer_id").agg(m.sale_count(), m.revenue())
    )
    return (
        star["dim_customers"]
        .select("customer_id", *location_columns)
        .join(addresses, "customer_id")
        .withColumn("conflicts", concat_ws(",", *map(flag_conflict, location_columns)))
        .filter(col("conflicts") != "")
        .join(customer_totals, "customer_id", "left")
        .fillna({"sale_count": 0})
    )


def unknown_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales assigned to the unknown customer, for review before publishing excludes them."""
    return select_where(
        Warehouse(spark, data_dir)["fact_sales"], col("customer_id") == UNKNOWN
    )


def _find_invalid_keys(star: Tables) -> DataFrame:
    def check_table(name: str, key: str) -> DataFrame:
        invalid_keys = count_by_columns(star[name], [key]).filter(
            isnull(key) | (col("row_count") > 1)
        )
        string_keys = invalid_keys.select(
            col(key).cast("string").alias("key_value"), "row_count"
        )
        return with_constants(string_keys, table_name=name, column_name=key)

    return union_all(check_table(name, key) for name, key in AUDITED_KEYS.items())
