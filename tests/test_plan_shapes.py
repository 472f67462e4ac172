"""Tests for the physical plan properties that determine how the jobs scale."""

import pytest

from logspike.graphs import rank
from logspike.operators.baseline import learn_baseline
from logspike.operators.counts import count_all_windows, count_company_windows
from logspike.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_join_summary,
)
from logspike.plans import named_queries
from logspike.rule import STANDARD_RULE
from logspike.sources.tables import Tables
from logspike.streaming.spikes import SpikeDetector
from logspike.workspace import materialize
from tests.builders import line, make_lines_df

FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoop", "Python", "Pandas")


@pytest.fixture
def inputs(spark, configure, folders) -> Tables:
    """Return the edge-case tables with auto-broadcast disabled to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    return Tables(spark, folders("odd"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_baseline_splits_each_line_once_and_aggregates_before_shuffle(inputs, plan_of):
    plan = plan_of(learn_baseline(count_all_windows(inputs.archive)))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("split(") == 1
    assert "partial_count" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query, shuffles",
    [
        ("rolling_backtest", 2),
        ("spike_free_baseline", 2),
        ("watermark_delay_sweep", 1),
        ("weekday_alerts", 4),
        ("threshold_sweep", 5),
    ],
)
def test_queries_stay_within_shuffle_limit(spark, inputs, plan_of, query, shuffles):
    plan = plan_of(named_queries()[query](spark, inputs.folder))
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "query", ["latest_alert_report", "report_history", "co_viewed_peers"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, inputs, plan_of, query
):
    plan = plan_of(named_queries()[query](spark, inputs.folder))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )
    assert "BroadcastExchange" not in plan


def test_micro_batch_pushes_time_slot_filter_down_to_baseline_scan(
    spark, inputs, plan_of
):
    counts_df = count_company_windows(make_lines_df(spark, [line("10:00:00")] * 9))
    plan = plan_of(SpikeDetector(inputs.baseline, STANDARD_RULE).spiking(counts_df))
    assert (
        "GreaterThanOrEqual(start_time,10:00:00), LessThanOrEqual(start_time,10:00:00)"
        in plan
    )
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan


def test_page_rank_computes_each_iteration_once_and_shuffles_one_score(
    spark, inputs, plan_of
):
    edges_df = spark.range(99).selectExpr(
        "id AS src", "id * 7 % 99 AS dst", "1D AS share"
    )
    scores_df = spark.range(99).selectExpr("id AS node", "1D AS score")
    result_df = rank._walk(materialize(edges_df), materialize(scores_df), damping=0.85)
    assert result_df.toArrow().num_rows == 99
    plan = plan_of(result_df).partition("Initial Plan")[0]
    assert (
        plan.count("functions=[partial_sum(") == 8 and plan.count("[partial_max(") == 1
    )


def test_page_rank_does_not_broadcast_scores(spark, plan_of):
    edges_df = spark.range(99).selectExpr(
        "id AS src", "id * 7 % 99 AS dst", "1D AS share"
    )
    scores_df = spark.range(99).selectExpr("id AS node", "1D AS score")
    result_df = rank._walk(materialize(edges_df), materialize(scores_df), damping=0.85)
    assert result_df.toArrow().num_rows == 99
    assert "Broadcast" not in plan_of(result_df)


def test_broadcast_is_skipped_above_row_limit(inputs, plan_of):
    joined_df = inputs.alerts.join(
        broadcast_if_small(inputs.companies, MAX_BROADCAST_ROWS + 1), "cik"
    )
    assert "Broadcast" not in plan_of(joined_df)


def test_skew_join_summary_splits_skewed_partition(spark, inputs, configure, plan_of):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 100, id, 0) AS key", "id"
    )
    summary_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        assert joined_df.toArrow().num_rows == 20_000
        return "skew=true" in plan_of(joined_df)

    assert not uses_skew_join(skewed_df.join(summary_df, "key"))
    assert uses_skew_join(skew_join_summary(skewed_df, summary_df, "key"))
