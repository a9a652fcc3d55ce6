"""End-to-end pipeline from a raw extract to a report."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tallymart.audits.star import write_audit
from tallymart.functions import measures as m
from tallymart.plans.cleaning import write_clean_sales
from tallymart.plans.publishing import write_published_sales
from tallymart.plans.rules import LoadRules
from tallymart.plans.star import write_star
from tallymart.reports.salespeople import aggregate_by_salesperson
from tallymart.reports.view import build_sales_view
from tallymart.session import run_concurrently
from tallymart.sources.warehouse import Warehouse


def raw_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Clean, model, audit and publish the raw extract, then report sales by salesperson.

    Every write is labeled with ``run_id``, which defaults to a fingerprint of the input files.
    An interrupted run therefore resumes after its last completed table, while new input or rules
    create new versions of all tables. To revert to earlier input or rules, pass a new ``run_id``.
    The output directory can then be used as input to any other report.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    run_id = run_id or source.fingerprint("raw_sales", "product_costs")
    label = "-".join(map(str, ["run", run_id, *astuple(rules)]))

    def copy_costs() -> None:
        if target.root != source.root:
            target.table("product_costs").replace(source["product_costs"], label)

    def audit_and_publish() -> None:
        write_audit(target, target, label)
        write_published_sales(target, target, label, target["audit_findings"])

    sales = write_clean_sales(
        rules.spell(source["raw_sales"]),
        target,
        rules.duplicates,
        label,
        from_files=True,
    )
    run_concurrently(
        spark,
        lambda: write_star(sales, target, rules, label),
        lambda: target.snapshot("sales_clean", "sales_clean_backup", label),
        copy_costs,
    )
    measures = m.order_count(), m.revenue(), m.net_revenue(), m.profit()
    report, _ = run_concurrently(
        spark,
        lambda: target.table("sales_by_salesperson").replace(
            aggregate_by_salesperson(
                target, build_sales_view(target, "profit"), *measures
            ),
            label,
        ),
        audit_and_publish,
    )
    return report
