"""Tests for table reads, table writes and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, upper

from tallymart.schemas import EXPORTED_SALE, SCHEMAS
from tallymart.session import run_concurrently
from tallymart.sources.scans import FORMAT_OPTIONS, save_table, scan_table
from tallymart.sources.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    get_scratch_dir,
)
from tallymart.sources.warehouse import Warehouse
from tests.support import (
    snapshot_files,
    make_df,
    raw_sale,
    rows_of,
    stopping_at,
    write_warehouse,
)


@pytest.fixture
def people(output):
    return output.table("dim_salesperson")


@pytest.fixture
def person(spark):
    return lambda key, name: make_df(spark, "dim_salesperson", [(key, name)])


def test_appends_and_upserts_apply_to_latest_version(people, person):
    people.replace(person("S0", "gone"))
    people.replace(person("S1", "first"))
    people.append(person("S2", "second"))
    people.upsert(person("S1", "renamed"))
    people.upsert(person("S1", "again").union(person("S3", "third")))
    expected = [("S1", "again"), ("S2", "second"), ("S3", "third")]
    assert rows_of(people.read()) == expected
    people.compact()
    assert len(people.current_writes()) == 1
    assert rows_of(people.read()) == expected


def test_append_with_duplicate_label_is_noop_and_returns_original_rows(people, person):
    people.append(person("S1", "first"), "load-1")
    assert rows_of(people.append(person("S2", "second"), "load-1")) == [("S1", "first")]
    assert rows_of(people.read()) == [("S1", "first")]
    assert people.labels() == {"load-1"}


def test_uncommitted_write_is_invisible_and_can_be_retried(people, person):
    people.replace(person("S1", "first"))
    with stopping_at(people.name):
        people.append(person("S2", "second"), "load-1")
    assert rows_of(people.read()) == [("S1", "first")]
    people.append(person("S2", "second"), "load-1")
    assert rows_of(people.read()) == [("S1", "first"), ("S2", "second")]


def test_replacing_table_from_itself_preserves_existing_files(spark, tmp_path):
    root = write_warehouse(tmp_path, dim_salesperson=[("S1", "ann")])
    original_files = snapshot_files(root)
    table = Warehouse(spark, root).table("dim_salesperson")
    original_df = table.read()
    table.replace(original_df.withColumn("salesperson_name", upper("salesperson_name")))
    assert rows_of(table.read()) == [("S1", "ANN")]
    assert rows_of(original_df) == [("S1", "ann")]
    assert original_files.items() <= snapshot_files(root).items()


def test_note_columns_are_stored_but_excluded_from_table_schema(people, person):
    written_df = people.replace(
        person("S1", "Ann").withColumn("why", lit("new")), notes=["why"]
    )
    assert rows_of(written_df) == [("S1", "Ann", "new")]
    assert people.read().schema == SCHEMAS["dim_salesperson"]


def test_invalid_operations_raise_descriptive_errors(output, people, person):
    with pytest.raises(FileNotFoundError, match="dim_salesperson"):
        people.read()
    with pytest.raises(ValueError, match="label"):
        people.append(person("S1", "Ann"), "../elsewhere")
    with pytest.raises(ValueError, match="no declared key"):
        output.table("notes").upsert(person("S1", "Ann"))


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    source = Warehouse(spark, write_warehouse(tmp_path, raw_sales=[raw_sale("O1")]))
    original_fingerprint = source.fingerprint("raw_sales")
    assert source.fingerprint("raw_sales") == original_fingerprint
    write_warehouse(tmp_path, raw_sales=[raw_sale("O2")])
    assert source.fingerprint("raw_sales") != original_fingerprint


def test_fingerprint_changes_when_part_file_is_rewritten(output, people, person):
    save_table(person("S1", "Ann"), f"{people.folder}.csv", "csv")
    original_fingerprint = output.fingerprint(people.name)
    for part_file in Path(f"{people.folder}.csv").glob("part-*"):
        part_file.write_text(part_file.read_text().replace("Ann", "Bob"))
    assert output.fingerprint(people.name) != original_fingerprint


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv"])
def test_sales_round_trip_through_each_format(spark, tmp_path, source_format):
    rows = [raw_sale("O1", product_name='12" kite, red', city=" Süd "), raw_sale(None)]
    sales = make_df(spark, "raw_sales", rows).drop("loaded_at")
    path = str(tmp_path / "sales")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sales.write.save(path, source_format, header=True, escape='"', **whitespace_options)
    assert rows_of(scan_table(spark, path, EXPORTED_SALE, source_format)) == rows_of(
        sales
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_source_table_in_any_format_supports_append(people, person, file_format):
    save_table(
        person("S1", ' Bo "B", Jr '), f"{people.folder}.{file_format}", file_format
    )
    people.append(person("S2", None))
    assert rows_of(people.read()) == [("S1", ' Bo "B", Jr '), ("S2", None)]


def test_source_table_in_multiple_formats_raises(people, person):
    for file_format in ("csv", "orc"):
        save_table(person("S1", "Ann"), f"{people.folder}.{file_format}", file_format)
    with pytest.raises(ValueError, match="several formats"):
        people.read()


def test_catalog_table_is_read_with_declared_schema(spark):
    source_df = make_df(
        spark, "salesperson_name string, salesperson_id int", [("Ann", 1)]
    )
    source_df.createOrReplaceTempView("staff")
    staff = scan_table(spark, "staff", SCHEMAS["dim_salesperson"], "table")
    assert rows_of(staff) == [("1", "Ann")]


def test_scratch_dir_comes_from_spark_config():
    mock_spark = Mock(**{"conf.get.return_value": "hdfs:///shared/"})
    assert get_scratch_dir(mock_spark) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_has_no_local_fallback_on_cluster(master):
    mock_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    mock_spark = Mock(sparkContext=mock_context, **{"conf.get.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)


def test_scratch_scope_removes_only_its_own_intermediates(spark):
    def write_intermediate():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path).parent

    unscoped_dir = write_intermediate()
    with scratch_scope(spark):
        scoped_dirs = [
            write_intermediate(),
            *run_concurrently(spark, write_intermediate),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert rows_of(materialize_result(spark, build_result)) == [(1,), (2,)]
    assert not any(Path(urlparse(file).path).exists() for file in intermediate_files)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
