"""Win probability of each open status, modelling observed transitions as a Markov chain.

A status's win probability is the transition-weighted average over its next statuses. A tenant
normally has a few dozen statuses, so its linear system is solved in a single task. Tenants too
large for one task use iterative self-joins, each of which doubles the number of steps covered.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.measures.funnel import TRANSITION_KEY, stage_entries
from funnelhouse.settings import LOST_STATUS_ID, WON_STATUS_ID

_MOVES_PER_TASK = 250_000
# Up to this many states, a dense matrix is small enough for an exact, direct solve.
_DENSE_STATES = 2000
_STATE_KEY = ["client_id", "state"]
_TOLERANCE = 1e-12
_WON_STATE = "won"


def status_win_probability(log: DataFrame) -> DataFrame:
    """Compute each open status's outgoing transition count and probability of a win before a loss."""
    entry_counts = materialize(stage_entries(log).groupBy(*TRANSITION_KEY).count())
    outgoing_total = F.sum("count").over(Window.partitionBy(*_STATE_KEY))
    transitions = materialize(
        entry_counts.where(~F.col("from_status_id").isin(WON_STATUS_ID, LOST_STATUS_ID))
        .select(
            "client_id",
            _state_id("from").alias("state"),
            F.when(F.col("to_status_id") == WON_STATUS_ID, _WON_STATE)
            .otherwise(_state_id("to"))
            .alias("target"),
            "count",
        )
        .withColumn("share", F.col("count") / outgoing_total)
    )
    outgoing_counts = transitions.groupBy(*_STATE_KEY).agg(
        F.sum("count").alias("move_cnt")
    )
    open_states = entry_counts.where(
        ~F.col("to_status_id").isin(WON_STATUS_ID, LOST_STATUS_ID)
    ).select(
        "client_id", _state_id("to").alias("state"), "to_pipeline_id", "to_status_id"
    )
    return (
        open_states.distinct()
        .join(outgoing_counts, _STATE_KEY, "left")
        .join(_solve_win_probabilities(transitions), _STATE_KEY, "left")
        .selectExpr(
            "client_id",
            "to_pipeline_id AS pipeline_id",
            "to_status_id AS status_id",
            "coalesce(move_cnt, 0) AS move_cnt",
            "coalesce(chance, 0) AS win_probability",
        )
    )


def _state_id(end: str) -> Column:
    return F.expr(f"concat({end}_pipeline_id, '/', {end}_status_id)")


def _solve_win_probabilities(transitions: DataFrame) -> DataFrame:
    is_large = (F.count("*") > _MOVES_PER_TASK) | (
        F.count_distinct("state") > _DENSE_STATES
    )
    large_tenants = (
        transitions.groupBy("client_id")
        .agg(is_large.alias("is_large"))
        .where("is_large")
    )
    if large_tenants.isEmpty():
        return _solve_in_memory(transitions)
    small_tenant_edges, large_tenant_edges = (
        join_lookup(transitions, large_tenants, ["client_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _solve_in_memory(small_tenant_edges).union(
        _solve_by_joins(materialize(large_tenant_edges))
    )


def _solve_in_memory(transitions: DataFrame) -> DataFrame:
    schema = "client_id bigint, state string, chance double"
    return transitions.groupBy("client_id").applyInArrow(_solve_tenant, schema)


def _solve_tenant(edges: pa.Table) -> pa.Table:
    states = edges["state"].unique()
    num_states = len(states)
    # All targets with no outgoing transitions, including won and lost, share the last index.
    source_idx, target_idx = (
        pc.index_in(edges[name], states).fill_null(num_states).to_numpy()
        for name in ("state", "target")
    )
    transition_probs = edges["share"].to_numpy()
    direct_win_probs = np.bincount(
        source_idx,
        transition_probs * pc.equal(edges["target"], _WON_STATE).to_numpy(),
        num_states + 1,
    )
    # States that cannot reach a win have probability 0 and would make the system singular.
    can_win = direct_win_probs > 0
    while (frontier := can_win[target_idx] & ~can_win[source_idx]).any():
        can_win[source_idx[frontier]] = True
    matrix = np.eye(num_states + 1)
    np.subtract.at(
        matrix, (source_idx, target_idx), transition_probs * can_win[target_idx]
    )
    win_probs = (np.linalg.solve(matrix, direct_win_probs).clip(0, 1) * can_win)[
        :num_states
    ]
    return pa.table(
        [edges["client_id"][:num_states], states, win_probs], [*_STATE_KEY, "chance"]
    )


def _solve_by_joins(transitions: DataFrame) -> DataFrame:
    """Square the transition matrix until the mass in open states that can still win is negligible."""
    won_self_loops = transitions.selectExpr(
        "client_id", f"'{_WON_STATE}'", f"'{_WON_STATE}'", "1D"
    ).distinct()
    paths = transitions.select(*_STATE_KEY, "target", "share").union(won_self_loops)
    while True:
        next_paths = paths.selectExpr(
            "client_id", "state AS via", "target", "share AS onward_share"
        )
        paths = materialize(
            paths.withColumnRenamed("target", "via")
            .join(next_paths, ["client_id", "via"])
            .groupBy(*_STATE_KEY, "target")
            .agg(F.expr("sum(share * onward_share) AS share"))
            .where("share > 0")
        )
        win_probs = paths.where(
            (F.col("target") == _WON_STATE) & (F.col("state") != _WON_STATE)
        )
        winnable_states = win_probs.selectExpr("client_id", "state AS target")
        unabsorbed_paths = join_lookup(
            paths, winnable_states, ["client_id", "target"], "left_semi"
        )
        if (unabsorbed_paths.agg(F.sum("share")).first()[0] or 0) <= _TOLERANCE:
            return win_probs.selectExpr(*_STATE_KEY, "least(share, 1) AS chance")
