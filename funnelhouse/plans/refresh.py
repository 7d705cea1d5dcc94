"""Run the end-to-end refresh: loss reasons, then statuses, then leads."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.operators.tenants import select_tenant, tenant_context
from funnelhouse.plans.dimension_refresh import refresh_loss_reasons, refresh_statuses
from funnelhouse.plans.lead_sync import SyncOptions, sync_leads
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES_BY_MODE = {
    "dims": ("reasons", "statuses"),
    "leads": ("leads",),
    "all": ("reasons", "statuses", "leads"),
}


def refresh(
    warehouse: Warehouse,
    inputs: Snapshot,
    mode: str | None,
    options: SyncOptions,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Run each stage of `mode` for all tenants. A missing or unknown mode raises before any write.

    A tenant stops at its first failed stage, without rolling back earlier stages or affecting other
    tenants. Lead pages are read from `inputs` unless `pages` is given. Returns one row per tenant:
    `outcome` ('ok', 'skipped' or '<stage>_failed'), `problem`, and `<stage>_written` per stage.
    """
    if mode not in STAGES_BY_MODE:
        raise ValueError(f"choose a mode: {', '.join(STAGES_BY_MODE)}")
    context = select_tenant(
        tenant_context(inputs["tenants"], inputs["integrations"]), options.slug
    )
    progress = materialize(
        context.withColumn("outcome", F.expr("if(loadable, 'ok', 'skipped')"))
    )
    for stage in STAGES_BY_MODE[mode]:
        log.info("refreshing %s", stage)
        if stage == "reasons":
            responses = inputs["dictionary_pages"]
            report = refresh_loss_reasons(
                warehouse.loss_reason_dim, responses, progress
            )
        elif stage == "statuses":
            report = refresh_statuses(
                warehouse.status_dim, inputs["dictionary_pages"], progress
            )
        else:
            lead_pages = inputs["lead_pages"] if pages is None else pages
            report = sync_leads(warehouse, lead_pages, progress, options).selectExpr(
                "client_id", "rows_appended AS row_cnt", "error AS problem"
            )
        progress = materialize(_apply_stage_results(progress, stage, report))
    count_columns = (f"{stage}_written" for stage in STAGES_BY_MODE[mode])
    return progress.select(
        "client_id", "client_slug", "outcome", "problem", *count_columns
    )


def _apply_stage_results(
    progress: DataFrame, stage: str, report: DataFrame
) -> DataFrame:
    """Join a stage's results to the tenant context and mark failed tenants as not loadable."""
    has_failed = F.isnotnull("cause")
    column_updates = {
        f"{stage}_written": F.expr("if(cause IS NULL, coalesce(row_cnt, 0), 0)"),
        "outcome": F.when(has_failed, f"{stage}_failed").otherwise(F.col("outcome")),
        "problem": F.coalesce("problem", "cause"),
        "loadable": F.col("loadable") & ~has_failed,
    }
    joined = progress.join(
        report.withColumnRenamed("problem", "cause"), "client_id", "left"
    )
    return joined.withColumns(column_updates).drop("row_cnt", "cause")
