"""Render the daily report as text for each tenant's owner."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.deals import summed
from funnelhouse.functions.numbers import format_money
from funnelhouse.reports.days import ReportDays
from funnelhouse.reports.figures import (
    METRICS,
    FUNNEL_DAY_KEY,
    TENANT_DAY_KEY,
    aggregate_daily_activity,
    compute_funnel_metrics,
    rank_loss_reasons,
    rank_sources,
)
from funnelhouse.schemas import FUNNEL_KEY

# Report templates. Each placeholder in braces refers to a column.
REPORT_TEMPLATE = "📊 Отчёт за {date}\n\n{sections}\n\n\n{closing}"
SECTION_TEMPLATE = """\
📌 {title}

Обращения:
{source_lines}
Итого: {inbound_cnt} обращений

Продажи (CRM):
✅ Успешно — {won_cnt} сделок
💰 Выручка — {won_text}

❌ Нереализовано:
• {lost_cnt} сделок
💸 Потенциально недополучено — {missed}

Причины отказов:
{reason_lines}"""
SECTION_SEPARATOR = "\n\n\n"
CLOSING_TEMPLATE = """\
Итого по всем воронкам:
Обращения: {inbound_cnt}
✅ Успешно: {won_cnt} сделок, выручка {won_text}
❌ Отказы: {lost_cnt} сделок
💸 Потенциально недополучено: {missed}"""
SOURCE_LINE_TEMPLATE = "• {source} — {cnt}"
NO_SOURCES_TEXT = "• нет данных"
REASON_LINE_TEMPLATE = "— {reason} — {cnt}"
PRICED_REASON_LINE_TEMPLATE = "— {reason} — {cnt} (≈ {amount})"
NO_REASONS_TEXT = "— нет данных"
MISSED_REVENUE_TEMPLATE = "~{lost_text}"
MISSED_REVENUE_UNKNOWN_TEXT = "неизвестно (бюджет не указан)"
MISSED_REVENUE_UNKNOWN_COUNT_TEMPLATE = (
    MISSED_REVENUE_UNKNOWN_TEXT + "\n• Сделок без бюджета: {lost_budget_unknown_cnt}"
)


def render_funnel_sections(
    leads: DataFrame, funnels: DataFrame, reasons: DataFrame, days: ReportDays
) -> DataFrame:
    """Render a `section` per configured funnel and report day, with its metrics and `position`."""
    activity = aggregate_daily_activity(leads, days, itemized=True)
    sources = activity.where("inbound_cnt > 0").withColumnRenamed("inbound_cnt", "cnt")
    source_lines = _aggregate_lines(
        rank_sources(sources), _render(SOURCE_LINE_TEMPLATE), "source_lines"
    )
    reason_line = F.when(
        F.col("sum_price") > 0,
        _render(PRICED_REASON_LINE_TEMPLATE, amount=format_money("sum_price")),
    ).otherwise(_render(REASON_LINE_TEMPLATE))
    ranked_reasons = rank_loss_reasons(activity.where("lost_cnt > 0"), reasons)
    section_data = (
        compute_funnel_metrics(activity, funnels, days)
        .join(source_lines, FUNNEL_DAY_KEY, "left")
        .join(
            _aggregate_lines(ranked_reasons, reason_line, "reason_lines"),
            FUNNEL_DAY_KEY,
            "left",
        )
        .fillna({"source_lines": NO_SOURCES_TEXT, "reason_lines": NO_REASONS_TEXT})
        .join(funnels, FUNNEL_KEY)
    )
    section = _render(SECTION_TEMPLATE, missed=_render_missed_revenue()).alias(
        "section"
    )
    return _with_formatted_amounts(section_data).select(
        *FUNNEL_DAY_KEY, "position", *METRICS, section
    )


def render_closing_totals(metrics: DataFrame) -> DataFrame:
    """Render the `closing` summary for each tenant and day from its funnel metrics."""
    totals = _with_closing_text(metrics.groupBy(*TENANT_DAY_KEY).agg(*summed(METRICS)))
    return totals.select(*TENANT_DAY_KEY, "won_text", "lost_text", "closing")


def render_daily_reports(
    leads: DataFrame, funnels: DataFrame, reasons: DataFrame, days: ReportDays
) -> DataFrame:
    """Render the full `report` for each report day and each tenant with configured funnels."""
    ordered_sections = _concat_ordered(
        F.col("section"), ["position", "pipeline_id"], SECTION_SEPARATOR
    )
    tenant_days = (
        render_funnel_sections(leads, funnels, reasons, days)
        .groupBy(*TENANT_DAY_KEY)
        .agg(ordered_sections.alias("sections"), *summed(METRICS))
    )
    report = _render(
        REPORT_TEMPLATE,
        date=F.format_string("%02d.%02d", F.dayofmonth("day"), F.month("day")),
    )
    return _with_closing_text(tenant_days).select(
        *TENANT_DAY_KEY, report.alias("report")
    )


def _render(template: str, **overrides: Column) -> Column:
    parts = list(Formatter().parse(template))
    pattern = "".join(text + ("%s" if name else "") for text, name, *_ in parts)
    return F.format_string(
        pattern, *(overrides.get(name, name) for _, name, *_ in parts if name)
    )


def _concat_ordered(text: Column, order_by: list[str], separator: str) -> Column:
    sorted_structs = F.sort_array(
        F.collect_list(F.struct(*order_by, text.alias("text")))
    )
    return F.array_join(sorted_structs["text"], separator)


def _aggregate_lines(ranked: DataFrame, line: Column, alias: str) -> DataFrame:
    return ranked.groupBy(*FUNNEL_DAY_KEY).agg(
        _concat_ordered(line, ["rank"], "\n").alias(alias)
    )


def _render_missed_revenue() -> Column:
    return (
        F.when(F.col("lost_sum") > 0, _render(MISSED_REVENUE_TEMPLATE))
        .when(
            F.col("lost_budget_unknown_cnt") > 0,
            _render(MISSED_REVENUE_UNKNOWN_COUNT_TEMPLATE),
        )
        .otherwise(MISSED_REVENUE_UNKNOWN_TEXT)
    )


def _with_formatted_amounts(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {"won_text": format_money("won_sum"), "lost_text": format_money("lost_sum")}
    )


def _with_closing_text(totals: DataFrame) -> DataFrame:
    closing = _render(CLOSING_TEMPLATE, missed=_render_missed_revenue())
    return _with_formatted_amounts(totals).withColumn("closing", closing)
