"""Analytics queries for funnels, sales, demand and customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.measures import contacts, demand, funnel, sales
from funnelhouse.queries.rehearsal import REPORT_TIME, read_current, read_log
from funnelhouse.sources.snapshot import Snapshot


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lead transitions between statuses."""
    return funnel.status_transitions(read_log(spark, folder))


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long leads stay in each open status."""
    return funnel.time_in_status(read_log(spark, folder))


def funnel_stage_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the leads that reached each funnel stage."""
    return funnel.stage_reach(
        read_log(spark, folder), Snapshot(spark, folder)["status_dim"]
    )


def open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each funnel's end-of-day backlog of open leads."""
    return funnel.open_backlog(read_log(spark, folder))


def reopened_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Report leads reopened after closing and the revenue recovered."""
    return funnel.reopened_leads(read_log(spark, folder))


def stale_open_leads(
    spark: SparkSession, folder: str, at: datetime = REPORT_TIME
) -> DataFrame:
    """Return each manager's ten most valuable leads that have been idle for two weeks."""
    return sales.stale_open_leads(read_current(spark, folder), at)


def manager_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank managers by monthly revenue."""
    return sales.manager_leaderboard(read_current(spark, folder))


def sales_cycle_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of the time taken to win or lose a deal."""
    return sales.sales_cycle_percentiles(read_current(spark, folder))


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue with rolling totals."""
    return sales.rolling_revenue(read_current(spark, folder))


def campaign_performance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up performance by source, UTM source and campaign, with subtotals."""
    return sales.campaign_rollup(read_current(spark, folder))


def weekly_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion over time for each weekly cohort of new leads."""
    return sales.weekly_cohorts(read_current(spark, folder))


def inbound_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate inbound enquiries by local hour of the week."""
    tenants = Snapshot(spark, folder)["tenants"]
    return demand.inbound_by_local_hour(read_current(spark, folder), tenants)


def inbound_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's enquiry volume with the previous four weeks."""
    return demand.inbound_spikes(read_current(spark, folder))


def frequent_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search terms that generate the most leads."""
    return demand.frequent_search_terms(read_current(spark, folder))


def tag_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lift for pairs of co-occurring tags."""
    return demand.tag_pair_lift(Snapshot(spark, folder)["raw_leads"])


def repeat_enquiries(spark: SparkSession, folder: str) -> DataFrame:
    """Return leads whose contact has enquired before."""
    return contacts.repeat_enquiries(read_current(spark, folder))


def touch_attribution_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution."""
    return contacts.touch_attribution(read_current(spark, folder))


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each lead to a customer cluster."""
    return contacts.contact_clusters(read_current(spark, folder))


def approx_distinct_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct phone numbers across enquiries."""
    return contacts.approx_distinct_contacts(read_log(spark, folder))
