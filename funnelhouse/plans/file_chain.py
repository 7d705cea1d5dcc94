"""Run the file-based pipeline, in which each step reads the previous step's output.

Each step is also a standalone job, so an interrupted run can resume from any intermediate folder.
Files are shared when there are many tenants, but each tenant is still validated independently.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.operators.csv_checks import LEADS_CSV
from funnelhouse.operators.json_checks import exported_records, staged_records
from funnelhouse.operators.tenants import loadable_tenants
from funnelhouse.plans.csv_loads import load_leads_csv
from funnelhouse.plans.exports import (
    export_flattened_json,
    export_lead_pages,
    export_stamped_json,
)
from funnelhouse.settings import DEFAULT_RULES, LeadRules
from funnelhouse.sources.csv_files import read_csv_location
from funnelhouse.sources.json_files import read_json_export
from funnelhouse.sources.tables import FactLog
from funnelhouse.sources.text_files import TextFiles


def load_via_files(
    table: FactLog,
    pages: DataFrame,
    staged_files: TextFiles,
    context: DataFrame,
    folder: str,
    loaded_at: datetime,
    rules: LeadRules = DEFAULT_RULES,
) -> DataFrame:
    """Export, tag by tenant, flatten and load landed pages and staged JSON, without a sync cursor.

    Intermediate files are kept in `exported`, `stamped` and `flat` under a new folder. Returns one
    row per `step` and `input`, with its `row_cnt` and, if it was rejected, the `problem`.
    """
    spark = table.spark
    exported_path, stamped_path, flat_path = (
        f"{folder}/{step}" for step in ("exported", "stamped", "flat")
    )

    def read_records(path: str) -> DataFrame:
        return exported_records(read_json_export(spark, path))

    loadable_pages = join_lookup(
        pages, loadable_tenants(context), ["client_id"], "left_semi"
    )
    malformed_pages = export_lead_pages(
        loadable_pages,
        context,
        exported_path,
        unbroken_tenants_only=True,
        may_share=True,
    )

    raw_records = read_records(exported_path).unionByName(
        staged_records(staged_files, context)
    )
    stamp_findings = export_stamped_json(raw_records, stamped_path)

    flatten_findings = export_flattened_json(
        read_records(stamped_path), flat_path, rules, may_share=True
    )

    file_metadata = {"kind": LEADS_CSV.name, "slug": None, "staged_at": loaded_at}
    lines = read_csv_location(spark, flat_path, LEADS_CSV.columns, **file_metadata)
    load_findings = load_leads_csv(table, lines, context, loaded_at)

    finding_exprs = ("delivery", "record_cnt", "nullif(verdict, 'ok')")
    reports = (
        malformed_pages.selectExpr(
            "'export'",
            "printf('page %d of tenant %d', page_id, client_id)",
            "0L",
            "'broken_page'",
        ),
        stamp_findings.selectExpr("'stamp'", *finding_exprs),
        flatten_findings.selectExpr("'flatten'", *finding_exprs),
        load_findings.selectExpr(
            "'load'", "path", "row_cnt", "nullif(action, 'append')"
        ),
    )
    return reduce(DataFrame.union, reports).toDF("step", "input", "row_cnt", "problem")
