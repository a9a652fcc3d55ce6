"""Tests for the command-line interface."""

import pytest

from tallymart.cli import build_parser, main
from tallymart.jobs import discover_jobs
from tallymart.reports.customers import top_bottom_customers
from tallymart.reports.slicers import Slicers
from tests.support import (
    assert_crosschecks,
    snapshot_files,
    make_df,
    rows_of,
    stopping_at,
)


def test_every_job_has_a_subcommand():
    parser = build_parser()
    help_text = parser.format_help()
    for name, job in discover_jobs().items():
        assert name in help_text
        assert parser.parse_args([name, "data"]).job is job


def test_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--year",
        "2021",
        "2022",
        "--region",
        "north",
        "--places",
        "2",
        "--save",
        result_path,
    ]
    main(["top_bottom_customers", sample_dir, *options])
    slicers = Slicers(year=[2021, 2022], region=["north"])
    expected = rows_of(top_bottom_customers(spark, sample_dir, slicers, places=2))
    assert len(expected) == 4
    assert rows_of(spark.read.parquet(result_path)) == expected


def test_job_writes_tables_and_prints_result(awkward_dir, output, capsys):
    main(
        [
            "build_star",
            awkward_dir,
            "--output-dir",
            output.root,
            "--duplicates",
            "purge",
        ]
    )
    assert "order_id" in capsys.readouterr().out
    assert_crosschecks(output["sales_clean"], awkward_dir, "clean_sales_purge")


def test_saves_report_as_csv(spark, sample_dir, tmp_path):
    main(
        [
            "revenue_vs_profit",
            sample_dir,
            "--save",
            str(tmp_path / "report"),
            "--format",
            "csv",
        ]
    )
    (part_file,) = (tmp_path / "report").glob("*.csv")
    first_fields = [
        line.partition(",")[0] for line in part_file.read_text().splitlines()
    ]
    assert first_fields == ["measure", "revenue", "net_revenue", "profit"]


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["clean_sales", "data", "--year", "2023"])


def test_compaction_supersedes_directories_without_deleting_them(spark, output, capsys):
    salesperson_table = output.table("dim_salesperson")
    for key in ("S1", "S2"):
        salesperson_table.append(make_df(spark, salesperson_table.name, [(key, "Ann")]))
    output.table("product_costs").replace(
        make_df(spark, "product_costs", [("P1", "1")])
    )
    with stopping_at("drafts"):
        output.table("drafts").replace(spark.range(1))
    files_before = snapshot_files(output.root)

    main(["compact", output.root, "--min-writes", "2"])
    assert capsys.readouterr().out == "compacted dim_salesperson\n"
    assert rows_of(salesperson_table.read()) == [("S1", "Ann"), ("S2", "Ann")]
    assert files_before.items() <= snapshot_files(output.root).items()

    main(["folders", output.root])
    entries = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert {
        path.removeprefix(f"{output.root}/"): state for state, _, path in entries
    } == {
        "dim_salesperson/00000001-append-": "unused",
        "dim_salesperson/00000002-append-": "unused",
        "dim_salesperson/00000003-replace-": "in_use",
        "drafts/00000001-replace-": "unused",
        "product_costs/00000001-replace-": "in_use",
    }
