"""Profiling and validation of incoming data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymart.operators.constraints import (
    ForeignKey,
    Unique,
    count_violations,
    max_length,
    not_null,
)
from tallymart.operators.counts import compute_column_profile, count_nulls
from tallymart.operators.ranking import preview
from tallymart.operators.repairs import parse_dates
from tallymart.operators.shaping import union_all
from tallymart.schemas import FOREIGN_KEYS, SALE_DATE_COLUMNS, SALE_KEY, STAR_TABLES
from tallymart.sources.exports import export_lines, classify_lines, verdict_counts
from tallymart.sources.warehouse import Warehouse

# Maximum length, in characters, that the star schema declares for each string column.
MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_name": 255,
    "city": 255,
    "state": 255,
    "region": 255,
    "product_id": 50,
    "product_name": 255,
    "category": 100,
    "sub_category": 100,
    "salesperson_id": 50,
    "salesperson_name": 255,
    "return_status": 50,
}


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line number per export file and validation verdict."""
    classified = classify_lines(Warehouse(spark, data_dir)["export_lines"])
    return classified.groupBy("file_name", "verdict").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def validate_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per validation verdict for each CSV export in a folder, without importing."""
    return verdict_counts(classify_lines(export_lines(spark.read, data_dir)))


def preview_raw_sales(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Preview up to ``count`` arbitrary rows of the raw extract."""
    return preview(Warehouse(spark, data_dir)["raw_sales"], count)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored type, null count and max length of each extract and star schema column."""
    tables = Warehouse(spark, data_dir).as_stored("raw_sales", *STAR_TABLES)
    return union_all(
        compute_column_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def staged_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the extract, treating unparseable dates as null."""
    staged = parse_dates(Warehouse(spark, data_dir)["raw_sales"], SALE_DATE_COLUMNS)
    return count_nulls(staged, staged.columns)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that violate each key, length and foreign key constraint of the star schema."""
    source = Warehouse(spark, data_dir)
    raw = source["raw_sales"]
    rules = [
        *map(not_null, SALE_KEY),
        Unique(["order_id"]),
        Unique(SALE_KEY),
        *(max_length(column, limit) for column, limit in MAX_LENGTHS.items()),
        *(
            ForeignKey(key, source[name])
            for key, name in FOREIGN_KEYS.items()
            if key in raw.columns
        ),
    ]
    return count_violations(raw, rules)
