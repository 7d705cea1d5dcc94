"""Check contact clusters and win probabilities against simple reference implementations."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from funnelhouse.measures.contacts import contact_clusters
from funnelhouse.models import status_odds
from funnelhouse.queries import estimates, insights
from funnelhouse.schemas import FACT_LOG
from funnelhouse.settings import LOST_STATUS_ID, WON_STATUS_ID
from tests.support.load_model import run_named_query
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_column_by_key,
    create_dataframe,
    group_rows,
)


def test_clusters_match_label_propagation(spark, snapshot):
    leads = {
        (row["client_id"], row["lead_id"]): row
        for row in run_named_query(snapshot, "current_leads")
    }
    keys_by_contact = {}
    for key, lead in leads.items():
        phones = [
            p for p in (lead["phone"], lead["phone_from_name"]) if len(p or "") >= 10
        ]
        email = (lead["email"] or "").strip().lower()
        for contact in [*phones, *([("address", email)] if email else [])]:
            keys_by_contact.setdefault((key[0], contact), []).append(key)
    labels, previous_labels = {key: key for key in leads}, None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for members in keys_by_contact.values():
            labels |= dict.fromkeys(members, min(labels[key] for key in members))
    sizes = Counter(labels.values())
    expected = [
        lead | {"cluster_id": labels[key][1], "cluster_size": sizes[labels[key]]}
        for key, lead in leads.items()
    ]
    assert_same_rows(insights.contact_clusters(spark, snapshot), expected)


def test_long_chain_forms_one_cluster_within_tenant(spark):
    # Synthetic phone numbers: each lead shares one with the next lead.
    lead_ids = random.Random(3).sample(range(5, 5000), 400)
    chain = [
        {
            "client_id": 1,
            "lead_id": lead_id,
            "phone": f"{n:010}",
            "phone_from_name": f"{n + 1:010}",
        }
        for n, lead_id in enumerate(lead_ids)
    ]
    leads_df = create_dataframe(
        spark, [*chain, chain[0] | {"client_id": 2, "lead_id": 1}], FACT_LOG
    )
    clusters_df = (
        contact_clusters(leads_df)
        .select("client_id", "cluster_id", "cluster_size")
        .distinct()
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (1, min(lead_ids), 400),
        (2, 1, 1),
    ]


def test_win_probabilities_match_markov_chain_limit(spark, snapshot):
    transitions = group_rows(
        run_named_query(snapshot, "status_transitions"), "client_id"
    )
    expected = []
    for tenant, states in group_rows(
        run_named_query(snapshot, "time_in_status"), "client_id"
    ).items():
        state_index = {
            (state["pipeline_id"], state["status_id"]): n
            for n, state in enumerate(states)
        }
        won, lost = len(states), len(states) + 1
        counts = np.zeros((lost + 1, lost + 1))
        for transition in transitions.get(tenant, []):
            source = state_index.get(
                (transition["from_pipeline_id"], transition["from_status_id"])
            )
            terminal = won if transition["to_status_id"] == WON_STATUS_ID else lost
            target = state_index.get(
                (transition["to_pipeline_id"], transition["to_status_id"]), terminal
            )
            if source is not None:
                counts[source, target] += transition["move_cnt"]
        transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        transition_matrix[won, won] = 1
        limit_matrix = np.linalg.matrix_power(transition_matrix, 2**20)
        expected += [
            state
            | {
                "move_cnt": int(counts[n].sum()),
                "win_probability": limit_matrix[n, won],
            }
            for n, state in enumerate(states)
        ]
    assert_same_rows(estimates.status_win_probability(spark, snapshot), expected)


@pytest.mark.parametrize("exceeded_limit", [None, "_DENSE_STATES", "_MOVES_PER_TASK"])
def test_win_probabilities_with_cycles_and_dead_ends(
    spark, monkeypatch, exceeded_limit
):
    if exceeded_limit:
        monkeypatch.setattr(status_odds, exceeded_limit, 1)
    paths = [
        *[[1, 2, WON_STATUS_ID]] * 30,
        *[[1, LOST_STATUS_ID]] * 32,
        [1, 2, 1, 2, 3, 4, 3],
        [5],
        [11, WON_STATUS_ID, 11, LOST_STATUS_ID],
    ]
    facts = [
        {
            "client_id": 1,
            "lead_id": lead_id,
            "version": at(f"2024-01-{day:02}"),
            "load_seq": day,
        }
        | {"pipeline_id": 20 if 11 in path else 10, "status_id": status_id}
        for lead_id, path in enumerate(paths)
        for day, status_id in enumerate(path, 1)
    ]
    result_df = status_odds.status_win_probability(
        create_dataframe(spark, facts, FACT_LOG)
    )
    # Solved from x1 = x2 / 2 and x2 = (30 + x1) / 32.
    expected = {1: 30 / 63, 2: 60 / 63, 3: 0, 4: 0, 5: 0, 11: 0.5}
    assert collect_column_by_key(
        result_df, "status_id", "win_probability"
    ) == pytest.approx(expected, abs=1e-9)


def test_cycle_with_rare_exit_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(status_odds, "_DENSE_STATES", 1)
    monkeypatch.setattr(status_odds, "materialize", Mock(wraps=status_odds.materialize))
    transitions = [
        ("a", "b", 1.0),
        ("b", "a", 1 - 1e-6),
        ("b", "won", 0.25e-6),
        ("b", "lost", 0.75e-6),
    ]
    schema = {
        "client_id": "bigint",
        "state": "string",
        "target": "string",
        "share": "double",
    }
    result_df = status_odds._solve_win_probabilities(
        create_dataframe(
            spark, [dict(zip(schema, (1, *t))) for t in transitions], schema
        )
    )
    assert collect_column_by_key(result_df, "state", "chance") == pytest.approx(
        {"a": 0.25, "b": 0.25}
    )
    assert status_odds.materialize.call_count < 30
