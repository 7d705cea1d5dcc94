"""Test that sketches stay within error bounds and models beat naive baselines on held-out leads."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import fmean, median
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from funnelhouse.measures.demand import frequent_search_terms
from funnelhouse.models.budgets import estimate_budgets
from funnelhouse.models.buyers import segment_buyers
from funnelhouse.models.forecast import forecast_inbound
from funnelhouse.models.lead_sources import infer_sources
from funnelhouse.models.lead_win import predict_wins
from funnelhouse.models.loss_themes import compare_loss_themes
from funnelhouse.queries import audits, estimates, insights
from funnelhouse.queries.estimates import TRAINING_CUTOFF
from funnelhouse.queries.rehearsal import (
    REPORT_TIME,
    read_current,
    read_log,
    create_scratch_warehouse,
)
from funnelhouse.schemas import FACT_LOG, LEAD_KEY, LOSS_REASON_DIM
from funnelhouse.settings import DEFAULT_TIMEZONE, LOST_STATUS_ID, WON_STATUS_ID
from funnelhouse.sources.snapshot import Snapshot
from tests.support.load_model import run_named_query
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_column_by_key,
    create_dataframe,
    group_rows,
    read_snapshot,
    collect_rows,
    write_snapshot,
)

MODELS = [
    estimates.predict_lead_win,
    estimates.estimate_missing_budgets,
    estimates.infer_missing_sources,
    estimates.forecast_daily_inbound,
    estimates.segment_buyers,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def leads(sample):
    return run_named_query(sample, "current_leads")


def to_local_date(timestamp):
    return timestamp.astimezone(ZoneInfo(DEFAULT_TIMEZONE)).date()


def split(leads, get_label):
    """Return the training labels and the leads to score, tagged as "test" or "missing"."""
    train_labels, leads_to_score = [], []
    for lead in leads:
        if not (label := get_label(lead)):
            leads_to_score.append(lead | {"role": "missing", "actual": None})
        elif lead["created_at"] and lead["created_at"] >= TRAINING_CUTOFF:
            leads_to_score.append(lead | {"role": "test", "actual": label})
        elif lead["created_at"]:
            train_labels.append(label)
    return train_labels, leads_to_score


def test_distinct_contacts(spark, snapshot):
    phones = defaultdict(set)
    for row in read_snapshot(snapshot)["lead_facts"]:
        if row["created_at"] and row["phone"]:
            month = to_local_date(row["created_at"]).replace(day=1)
            for key in (
                (row["client_id"], month),
                (row["client_id"], None),
                (None, None),
            ):
                phones[key].add(row["phone"])
    result_rows = insights.approx_distinct_contacts(spark, snapshot).collect()
    assert Counter(row[:2] for row in result_rows) == Counter(list(phones))
    for client_id, month, estimate in result_rows:
        assert estimate == pytest.approx(len(phones[client_id, month]), rel=0.05, abs=2)


def test_load_lag_quantiles(spark, snapshot):
    changes = (
        row for row in read_snapshot(snapshot)["lead_facts"] if row["updated_at"]
    )
    lags = defaultdict(list)
    for (client_id, _, updated_at), loads in group_rows(
        changes, *LEAD_KEY, "updated_at"
    ).items():
        lag = min(row["etl_loaded_at"] for row in loads) - updated_at
        for key in (client_id, None):
            lags[key].append(lag.total_seconds())
    result_rows = audits.approx_load_lag_quantiles(spark, snapshot).collect()
    assert len(result_rows) == len(lags)
    for client_id, change_cnt, *quantiles, max_lag in result_rows:
        sorted_lags = sorted(lags[client_id])
        assert (change_cnt, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * change_cnt), 1)
            max_rank = min(math.ceil((probability + 0.005) * change_cnt), change_cnt)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_frequent_terms(spark, snapshot):
    current_leads = run_named_query(snapshot, "current_leads")
    term_counts = Counter(
        (lead["utm_term"] or "").strip().lower() for lead in current_leads
    )
    del term_counts[""]
    expected = [
        {"term": term, "lead_cnt": cnt, "total_cnt": term_counts.total()}
        for term, cnt in term_counts.items()
        if cnt * 200 >= term_counts.total()
    ]
    assert_same_rows(insights.frequent_search_terms(spark, snapshot), expected)


def test_frequent_terms_with_long_tail_distribution(spark):
    term_sql = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    searches_df = spark.range(400_000).selectExpr(f"{term_sql} AS utm_term")
    (row,) = frequent_search_terms(searches_df).collect()
    assert (row.term, row.total_cnt) == ("just in", 400_000)
    assert 2000 <= row.lead_cnt <= 2400


def test_win_model_runs_after_warehouse_load_and_spark_observation(spark, sample):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    fact_log_df = create_scratch_warehouse(
        Snapshot(session, sample), "lead_facts"
    ).lead_facts.read()
    scores = (
        predict_wins(fact_log_df, TRAINING_CUTOFF)
        .rows.select("win_probability")
        .distinct()
        .collect()
    )
    assert len(scores) > 10 and all(0 < score < 1 for (score,) in scores)


def test_win_model(spark, sample, leads):
    model = predict_wins(read_log(spark, sample), TRAINING_CUTOFF)
    holdout_leads = [
        lead
        | {
            "actual_won": {WON_STATUS_ID: True, LOST_STATUS_ID: False}.get(
                lead["status_id"]
            )
        }
        for lead in leads
        if lead["created_at"] and lead["created_at"] >= TRAINING_CUTOFF
    ]
    assert_same_rows(model.rows.drop("win_probability"), holdout_leads)
    rows_by_outcome = group_rows(collect_rows(model.rows), "actual_won")
    won, lost = (
        np.array([row["win_probability"] for row in rows_by_outcome[k,]])
        for k in (True, False)
    )
    auc = (np.sign(won[:, None] - lost).mean() + 1) / 2
    assert auc >= 0.60
    assert fmean([*won, *lost]) == pytest.approx(
        len(won) / (len(won) + len(lost)), abs=0.08
    )
    assert model.quality.first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_budget_model(spark, sample, leads):
    train_labels, expected = split(leads, lambda lead: max(lead["price"] or 0, 0))
    result_df = estimates.estimate_missing_budgets(spark, sample)
    assert_same_rows(
        result_df.selectExpr(*LEAD_KEY, "role", "actual_price AS actual"), expected
    )
    assert all(0 < row.estimated_price < math.inf for row in result_df.collect())
    test_rows = result_df.where("role = 'test'").collect()
    log_mae = fmean(
        abs(math.log(row.estimated_price / float(row.actual_price)))
        for row in test_rows
    )
    median_price = median(train_labels)
    assert log_mae <= 0.8 * fmean(
        abs(math.log(median_price / row.actual_price)) for row in test_rows
    )


def test_source_model(spark, sample, leads):
    train_labels, expected = split(leads, lambda lead: lead["source"])
    result_df = estimates.infer_missing_sources(spark, sample)
    assert_same_rows(
        result_df.selectExpr(*LEAD_KEY, "role", "actual_source AS actual"), expected
    )
    assert all(
        r.predicted_source in train_labels and 0 <= r.confidence <= 1
        for r in result_df.collect()
    )
    test_rows = result_df.where("role = 'test'").collect()
    ((majority_class, _),) = Counter(train_labels).most_common(1)
    accuracy = fmean(row.predicted_source == row.actual_source for row in test_rows)
    assert accuracy >= 0.25 + fmean(
        row.actual_source == majority_class for row in test_rows
    )


@pytest.mark.parametrize(
    ("model", "read", "target", "disguised", "answer"),
    [
        (predict_wins, read_log, "status_id", "285 - status_id", "win_probability"),
        (estimate_budgets, read_current, "price", "price * 7", "estimated_price"),
        (infer_sources, read_current, "source", "reverse(source)", "predicted_source"),
    ],
)
def test_models_have_no_label_leakage(
    spark, sample, model, read, target, disguised, answer
):
    original_df = read(spark, sample)
    is_holdout = F.col("created_at") >= F.lit(TRAINING_CUTOFF)
    perturbed_df = original_df.withColumn(
        target, F.when(is_holdout, F.expr(disguised)).otherwise(F.col(target))
    )
    expected = collect_rows(model(original_df, TRAINING_CUTOFF).rows)
    assert_same_rows(
        model(perturbed_df, TRAINING_CUTOFF).rows.select(*LEAD_KEY, answer), expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample, leads):
    counts = Counter(
        (r["client_id"], to_local_date(r["created_at"]))
        for r in leads
        if r["created_at"]
    )
    forecast_days = [
        estimates.FORECAST_START.date() + timedelta(days=n) for n in range(7)
    ]
    tenants = {client_id for client_id, day in counts if day < forecast_days[0]}
    result_rows = estimates.forecast_daily_inbound(spark, sample).collect()
    assert sorted(row[:3] for row in result_rows) == sorted(
        (client_id, day, counts[client_id, day])
        for client_id in tenants
        for day in forecast_days
    )
    actual = [row.actual_cnt for row in result_rows]
    baseline = [
        counts[row.client_id, row.day - timedelta(days=7)] for row in result_rows
    ]
    forecast = [row.forecast_cnt for row in result_rows]
    assert math.dist(forecast, actual) <= 0.9 * math.dist(baseline, actual)


def test_buyer_segments_have_low_within_cluster_variance(spark, sample, leads):
    sales = [
        lead
        for lead in leads
        if lead["status_id"] == WON_STATUS_ID and (lead["price"] or 0) > 0
        if lead["closed_at"] and lead["phone"]
    ]
    buyers = [
        deals[0]
        | {"deal_cnt": len(deals), "revenue": sum(deal["price"] for deal in deals)}
        | {
            "recency_days": (REPORT_TIME - max(d["closed_at"] for d in deals))
            / timedelta(days=1)
        }
        for deals in group_rows(sales, "client_id", "phone").values()
    ]
    result_df = estimates.segment_buyers(spark, sample)
    assert_same_rows(result_df.drop("segment"), buyers)
    feature_exprs = ["recency_days", "ln(deal_cnt)", "ln(revenue)"]
    matrix = np.array(result_df.selectExpr("segment", *feature_exprs).collect())
    z_scores = (matrix[:, 1:] - matrix[:, 1:].mean(axis=0)) / matrix[:, 1:].std(axis=0)
    clusters = [z_scores[matrix[:, 0] == segment] for segment in range(4)]
    assert all(map(len, clusters))
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.45 * (z_scores**2).sum()
    )


@pytest.mark.parametrize("query", MODELS)
def test_models_handle_edge_case_leads(spark, awkward, query):
    rows = query(spark, awkward).collect()
    assert rows and all(0 <= row[-1] < math.inf for row in rows)


def test_fewer_buyers_than_segments(spark):
    sale = {"client_id": 1, "status_id": WON_STATUS_ID, "closed_at": at("2024-01-05")}
    sales = [sale | {"phone": phone, "price": Decimal(phone)} for phone in ("1", "900")]
    segments_df = segment_buyers(create_dataframe(spark, sales, FACT_LOG), REPORT_TIME)
    assert collect_column_by_key(segments_df, "phone", "segment") == {"1": 0, "900": 1}


@pytest.mark.parametrize("query", MODELS)
def test_models_handle_insufficient_training_data(spark, tmp_path, query):
    timestamp = at("2024-01-05")
    lead = {
        "load_seq": 1,
        "client_id": 1,
        "lead_id": 1,
        "status_id": WON_STATUS_ID,
        "price": Decimal(5),
    }
    lead |= {
        "phone": "1",
        "created_at": timestamp,
        "closed_at": timestamp,
        "version": timestamp,
    }
    rows = query(spark, write_snapshot(tmp_path, lead_facts=[lead])).collect()
    assert rows and all(math.isfinite(row[-1]) for row in rows)


def test_forecast_includes_older_history(spark):
    start = estimates.FORECAST_START
    old_leads = [
        {"client_id": 1, "created_at": start - timedelta(days=n)}
        for n in range(90, 390)
    ]
    forecast_df = forecast_inbound(
        create_dataframe(spark, old_leads, FACT_LOG), start.date()
    )
    assert all(0.1 < row.forecast_cnt < 0.5 for row in forecast_df.collect())


def test_source_model_uses_all_name_tokens(spark):
    labeled_leads = [
        {"client_id": 1, "lead_id": n, "created_at": at("2023-11-01")}
        | {"name": f"the same long opening {source}", "source": source}
        for n, source in enumerate(["ad"] * 30 + ["tv"] * 20)
    ]
    unlabeled_lead = labeled_leads[-1] | {"lead_id": 99, "source": None}
    predictions_df = infer_sources(
        create_dataframe(spark, [*labeled_leads, unlabeled_lead], FACT_LOG),
        TRAINING_CUTOFF,
    ).rows
    assert collect_column_by_key(predictions_df, "lead_id", "predicted_source") == {
        99: "tv"
    }


def test_theme_model_classifies_unseen_loss_reasons(spark, sample):
    themes = {
        "Нельзя оплатить карточкой": "payment_terms",
        "xyz": "unassigned",
        "": "unspecified",
    }
    reasons = [
        {"client_id": n, "loss_reason_id": 1, "loss_reason_name": name}
        for n, name in enumerate(themes)
    ]
    lost_leads = [
        {"client_id": n, "loss_reason_id": 1, "status_id": LOST_STATUS_ID}
        for n in (0, 0, 0, 2)
    ]
    result = compare_loss_themes(
        create_dataframe(spark, reasons * 2, LOSS_REASON_DIM),
        create_dataframe(spark, lost_leads, FACT_LOG),
        Snapshot(spark, sample)["loss_reason_labels"],
    )
    assert collect_column_by_key(result.rows, "client_id", "theme") == dict(
        enumerate(themes.values())
    )
    assert (
        collect_column_by_key(result.rows, "theme", "overall_share")["payment_terms"]
        == 0.75
    )
    metrics = result.quality.first()
    assert (
        metrics.test_cnt >= 400
        and metrics.assigned_share >= 0.65
        and metrics.accuracy >= 0.9
    )


def test_theme_totals_include_every_lost_lead(spark, snapshot):
    lost_leads = [
        lead
        for lead in run_named_query(snapshot, "current_leads")
        if lead["status_id"] == LOST_STATUS_ID
    ]
    totals_df = (
        estimates.compare_loss_themes(spark, snapshot)
        .groupBy()
        .sum("lost_cnt", "lost_sum")
    )
    assert totals_df.first() == (
        len(lost_leads),
        sum(max(lead["price"] or 0, 0) for lead in lost_leads),
    )


def test_harmonized_reasons_and_held_out_labels(spark, snapshot):
    tables = read_snapshot(snapshot)
    valid_labels = [
        label
        for label in tables["loss_reason_labels"]
        if (label["wording"] or "").strip() and (label["theme"] or "").strip()
    ]
    grouped_leads = group_rows(
        run_named_query(snapshot, "current_leads"),
        "client_id",
        "loss_reason_id",
        "status_id",
    )
    expected = [
        label | {"role": "test", "actual_theme": label["theme"]}
        for label in valid_labels
        if label["is_holdout"]
    ]
    for key, rows in group_rows(
        tables["loss_reason_dim"], "client_id", "loss_reason_id"
    ).items():
        prices = [
            max(lead["price"] or 0, 0)
            for lead in grouped_leads.get((*key, LOST_STATUS_ID), [])
        ]
        wording = min({row["loss_reason_name"] for row in rows} - {None}, default=None)
        loss_totals = {"lost_cnt": len(prices), "lost_sum": sum(prices)}
        expected.append(rows[0] | loss_totals | {"role": "reason", "wording": wording})
    result_df = estimates.harmonize_loss_reasons(spark, snapshot)
    null_row = dict.fromkeys(result_df.columns)
    assert_same_rows(result_df.drop("theme"), [null_row | row for row in expected])

    rows, theme_by_text = collect_rows(result_df), {"": "unassigned"}
    train_themes = {label["theme"] for label in valid_labels if not label["is_holdout"]}
    for row in rows:
        normalized = " ".join((row["wording"] or "").lower().split())
        assert (
            theme_by_text.setdefault(normalized, row["theme"])
            == row["theme"]
            in {*train_themes, "unassigned"}
        )
    test_rows = [row for row in rows if row["role"] == "test"]
    if len(test_rows) >= 300:
        nonblank_reasons = [
            row
            for row in rows
            if row["role"] == "reason" and (row["wording"] or "").strip()
        ]
        assert fmean(row["theme"] == row["actual_theme"] for row in test_rows) >= 0.75
        assert fmean(row["theme"] == "unassigned" for row in nonblank_reasons) <= 0.2
