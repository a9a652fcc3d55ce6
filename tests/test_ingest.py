"""Tests for CSV validation and ingestion. Lines are synthetic; many are deliberately malformed."""

import csv
import io
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.audits.extract import validate_export_folder
from tallymart.plans.cleaning import clean_sales
from tallymart.plans.ingest import import_and_clean, import_export_files
from tallymart.schemas import EXPORTED_SALE
from tallymart.sources.exports import accepted_sales, classify_lines
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import TriggerConfig
from tests.support import assert_crosschecks, make_df, raw_sale, rows_of, stopping_at

HEADER = ",".join(EXPORTED_SALE.names)


def make_export_line(order_id="O1", **fields):
    sale = raw_sale(order_id, **fields)
    return ",".join(str(sale[name]) for name in EXPORTED_SALE.names)


def classify_text_lines(spark, lines):
    numbered_lines = [
        ("sales.csv", line_no, text) for line_no, text in enumerate(lines)
    ]
    return classify_lines(make_df(spark, "export_lines", numbered_lines))


LINES_BY_VERDICT = {
    "blank": [None, ""],
    "header": [HEADER],
    "bad_shape": [
        " ",
        make_export_line() + ",",
        make_export_line().rpartition(",")[0],
        make_export_line().replace(",", ";"),
        make_export_line(city='"open'),
        make_export_line(city='12" kite'),
        make_export_line(city='"closed"early'),
        make_export_line(city=' "padded"'),
    ],
    "bad_number": [
        HEADER.upper(),
        *(
            make_export_line(order_quantity=text)
            for text in ["1.0", "+1", " 1", "2147483648", "-", "٣"]
        ),
        *(
            make_export_line(discount=text)
            for text in [".5", "5.", "0.125", "1e1", "1000", '"0,5"', "NaN"]
        ),
        make_export_line(unit_price="100000000"),
        make_export_line(total_price="9" * 60),
    ],
    "accepted": [
        make_export_line(),
        "," * 19,
        make_export_line("#1", order_date="soon"),
        make_export_line(
            order_quantity="-2147483648", discount='"-999.99"', unit_price='""'
        ),
        make_export_line(order_quantity="0" * 50 + "1", total_price="0" * 50 + "1.5"),
        make_export_line(customer_name='"' + 'a "" quote, ' * 50_000 + '"'),
    ],
}


@pytest.mark.parametrize("verdict", LINES_BY_VERDICT)
def test_classifies_lines_with_expected_verdict(spark, verdict):
    actual = rows_of(
        classify_text_lines(spark, LINES_BY_VERDICT[verdict]), "line_no", "verdict"
    )
    assert actual == [
        (line_no, verdict) for line_no in range(len(LINES_BY_VERDICT[verdict]))
    ]


def test_fields_are_parsed_and_cast_without_cleaning(spark):
    location_fields = {"city": '" Süd, ""Alt"" "', "state": '""', "region": " "}
    sales_df = accepted_sales(
        classify_text_lines(
            spark,
            [make_export_line(**location_fields, order_quantity="-07", discount="1.5")],
        )
    )
    actual = rows_of(sales_df, "city", "state", "region", "order_quantity", "discount")
    assert actual == [(' Süd, "Alt" ', None, " ", -7, Decimal("1.50"))]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.tuples(*[st.text("a ,\"\\\t#;'é😀", max_size=6)] * 3), min_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [a, b, *[""] * 17, c] for a, b, c in records
    )
    sales_df = accepted_sales(
        classify_text_lines(spark, buffer.getvalue().splitlines())
    )
    actual = rows_of(sales_df.fillna(""), "order_id", "order_date", "return_status")
    assert actual == sorted(records)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_file_import_returns_accepted_lines(spark, request, tmp_path, output, folder):
    data_dir = request.getfixturevalue(folder)
    export_dir = tmp_path / "exports"
    lines = rows_of(Warehouse(spark, data_dir)["export_lines"])
    file_contents = defaultdict(str)
    for name, _, text in lines:
        file_contents[name] += f"{text or ''}\r\n"
    export_dir.mkdir()
    for name, text in file_contents.items():
        (export_dir / name).write_bytes(text.encode())

    imported_df = import_export_files(spark, str(export_dir), output.root)
    assert_crosschecks(imported_df, data_dir, "accepted_sales")
    skipped_count = sum(text in (None, "", HEADER) for _, _, text in lines)
    assert imported_df.count() + skipped_count + output[
        "export_quarantine"
    ].count() == len(lines)


def test_files_are_imported_exactly_once_after_failure(spark, tmp_path, output):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "monday.csv").write_text(
        "\n".join([HEADER, make_export_line("O1"), make_export_line("O1"), "cut,short"])
    )
    with stopping_at("export_quarantine"):
        import_export_files(spark, str(export_dir), output.root)
    (export_dir / "tuesday.csv").write_text(make_export_line("O2"))

    for _ in range(2):
        imported_df = import_export_files(spark, str(export_dir), output.root)
        assert rows_of(imported_df, "file_name", "order_id") == [
            ("monday.csv", "O1"),
            ("monday.csv", "O1"),
            ("tuesday.csv", "O2"),
        ]
    assert rows_of(output["export_quarantine"]) == [
        ("monday.csv", "cut,short", "bad_shape")
    ]
    assert rows_of(clean_sales(spark, output.root), "order_id") == [("O1",), ("O2",)]


def test_exports_are_validated_imported_and_streamed_to_clean_sales(
    spark, tmp_path, output
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    assert import_and_clean(spark, str(export_dir), output.root).isEmpty()
    first_file_lines = [
        HEADER,
        make_export_line("O1", customer_id="C2"),
        make_export_line(""),
        "cut",
    ]
    (export_dir / "a.csv").write_text("\n".join(first_file_lines))
    with stopping_at("sales_clean"):
        import_and_clean(spark, str(export_dir), output.root)
    (export_dir / "b.csv").write_text(
        "\n".join(
            [make_export_line("O1"), "", make_export_line("O2"), make_export_line("")]
        )
    )

    cleaned_df = import_and_clean(spark, str(export_dir), output.root)
    expected_rows = [(None, "C1"), (None, "C1"), ("O1", "C1"), ("O2", "C1")]
    assert rows_of(cleaned_df, "order_id", "customer_id") == expected_rows
    assert rows_of(cleaned_df) == rows_of(clean_sales(spark, output.root))
    expected_verdicts = [
        ("a.csv", "accepted", 2),
        ("a.csv", "bad_shape", 1),
        ("a.csv", "header", 1),
        ("b.csv", "accepted", 3),
        ("b.csv", "blank", 1),
    ]
    assert rows_of(validate_export_folder(spark, str(export_dir))) == expected_verdicts
    assert rows_of(output["export_verdicts"]) == expected_verdicts


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    lines = make_export_line("O1", city='"Ash\rford"'), make_export_line(
        "O2", state="Ke\rnt"
    )
    (tmp_path / "sales.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    imported_df = import_export_files(spark, str(tmp_path))
    assert rows_of(imported_df, "order_id", "city", "state", "return_status") == [
        ("O1", "Ash\rford", "Kent", "Not Returned"),
        ("O2", "Ashford", "Ke\rnt", "Not Returned"),
    ]


def test_export_backlog_is_committed_in_micro_batches(spark, tmp_path, output):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for i in range(4):
        (export_dir / f"{i}.csv").write_text(make_export_line(f"O{i}"))
    two_file_trigger = TriggerConfig(
        gigabytes_per_batch=2 * len(make_export_line()) / 2**30
    )
    assert (
        import_export_files(
            spark, str(export_dir), output.root, two_file_trigger
        ).count()
        == 4
    )
    assert output.table("raw_sales").labels() == {"import-0", "import-1"}
