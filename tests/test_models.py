"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from logspike.models import anomalies, crawlers, logistic
from logspike.operators.parsing import parse_valid_requests
from logspike.plans import models
from tests.builders import (
    to_archive_rows,
    utc_datetime,
    make_df,
    line,
    make_lines_df,
    write_tables,
)
from tests.compare import (
    assert_rows,
    fetch_sql_rows,
    parametrize_queries,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables

CLIENT_DAYS_SQL = """-- uses: topic_requests
SELECT ip, log_date, count(*), count(*) FILTER (crawler = 1) > 0
FROM topic_requests WHERE ip <> '' GROUP BY ALL
"""
RECENT_ALERTS_SQL = """-- uses: distinct_alerts
SELECT stream_start, cik, stream_count, EXISTS (
    SELECT 1 FROM distinct_alerts n
    WHERE n.cik = a.cik AND n.stream_start = a.stream_start + INTERVAL 300 SECOND
)
FROM (SELECT *, max(stream_start) OVER () AS newest FROM distinct_alerts) a
WHERE stream_start < newest AND stream_start > newest - INTERVAL 14 DAY
"""
FORECAST_DAYS_SQL = """-- uses: archive_requests, topic_requests
SELECT
    cik, day, (SELECT count(*) FROM topic_requests t WHERE t.cik = a.cik AND log_date = day), naive
FROM (
    SELECT
        cik, (SELECT max(log_date) FROM archive_requests) + unnest([1, 2, 3, 4, 5]) AS day,
        count(*) / (SELECT count(DISTINCT log_date) FROM archive_requests) AS naive
    FROM archive_requests GROUP BY cik
) a
"""
HOURLY_REQUESTS_SQL = """-- uses: requests
SELECT
    cik, h, count(*) FILTER (hit AND source = 'archive'), count(*) FILTER (hit AND source = 'topic')
FROM (
    SELECT *, hour(event_time) = h AS hit, min(source) OVER (PARTITION BY cik) AS first_source
    FROM (SELECT *, unnest(range(24)) AS h FROM requests)
    WHERE event_time IS NOT NULL AND cik IS NOT NULL
)
WHERE first_source = 'archive' GROUP BY cik, h
"""
CLOSED_WINDOWS_SQL = """-- uses: topic_counts
SELECT stream_start, cik, stream_count FROM topic_counts WHERE closed
"""


def as_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(result), columns=result.schema.names)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_queries("crawler_classifier")
def test_crawler_classifier_meets_auc_threshold_on_live_data(result, folder, tables):
    assert_rows(result.drop("score"), fetch_sql_rows(folder, CLIENT_DAYS_SQL))
    scored = as_pandas(result)
    assert scored.score.between(0, 1).all()
    if tables == "sample":
        assert area_under_curve(scored.score, scored.declared) >= 0.9


def test_crawler_features_ignore_ip_and_crawler_flag(spark):
    clients = [
        {"ip": "10.0.0.bot", "crawler": "1.0"},
        {"ip": "someone", "crawler": "0.0"},
    ]
    lines = [
        line(time, **client) for client in clients for time in ("10:00:00", "13:07:00")
    ]
    features_df = crawlers.build_client_day_features(
        parse_valid_requests(make_lines_df(spark, lines), *crawlers.FIELDS)
    )
    first, second = collect_sorted_rows(features_df.drop("ip", "declared"))
    assert first == second


def test_crawler_classifier_handles_training_data_without_crawlers(spark, tmp_path):
    requests_df = parse_valid_requests(
        make_lines_df(spark, [line("10:00:00")]), *crawlers.FIELDS
    )
    crawlers.train(requests_df, f"{tmp_path}/model")
    [(score,)] = collect_sorted_rows(
        crawlers.score(requests_df, f"{tmp_path}/model"), "score"
    )
    assert 0 <= score <= 0.5


@parametrize_queries("alert_persistence_model")
def test_alert_persistence_model_meets_auc_threshold(result, folder, tables):
    assert_rows(result.drop("score"), fetch_sql_rows(folder, RECENT_ALERTS_SQL))
    scored = as_pandas(result)
    assert scored.score.between(0, 1).all()
    if tables == "sample":
        assert area_under_curve(scored.score, scored.continued) >= 0.62


def test_future_alerts_do_not_leak_into_persistence_scores(spark, folders, tmp_path):
    history = generate_edge_case_tables(seed=7)["alert_history"]
    latest_start = max(row[0] for row in history)
    cutoff = utc_datetime("2024-01-27 00:00:00")
    filtered_history = [row for row in history if not cutoff < row[0] < latest_start]
    full, partial = (
        as_pandas(models.alert_persistence_model(spark, input_dir))
        for input_dir in (
            folders("odd"),
            write_tables(tmp_path, alert_history=filtered_history),
        )
    )
    assert len(partial) > 20
    assert list(partial.score) == pytest.approx(
        list(full.score[full.stream_start <= cutoff])
    )


@parametrize_queries("traffic_forecast")
def test_forecast_has_lower_error_than_daily_mean(result, folder, tables):
    assert_rows(result.drop("predicted"), fetch_sql_rows(folder, FORECAST_DAYS_SQL))
    forecast = as_pandas(result)
    assert forecast.predicted.between(0, np.inf, inclusive="left").all()
    if tables == "sample":
        errors = (
            forecast[["predicted", "naive"]].sub(forecast.actual, axis=0).abs().sum()
        )
        assert errors.predicted <= 0.92 * errors.naive


@parametrize_queries("smoothed_hour_profile")
def test_smoothed_profiles_have_lower_log_loss_than_site_profile(
    result, folder, tables
):
    assert_rows(result.drop("share"), fetch_sql_rows(folder, HOURLY_REQUESTS_SQL))
    profiles = as_pandas(result)
    assert (profiles.share > 0).all() and np.allclose(
        profiles.groupby("cik").share.sum(), 1
    )
    if tables == "sample":
        site_counts = profiles.groupby("hour_of_day").archive_requests.transform("sum")
        pooled_share = (site_counts + 1) / (profiles.archive_requests.sum() + 24)
        loss, pooled_loss = (
            -np.log([profiles.share, pooled_share]) @ profiles.topic_requests
        )
        assert loss <= 0.98 * pooled_loss


def test_companies_are_assigned_to_nearest_stored_centroid(spark, folder, tmp_path):
    clusters_df = models.profile_clusters(spark, folder, store=str(tmp_path))
    members = as_pandas(clusters_df).set_index("cik").sort_index()
    hourly_counts = pd.DataFrame(fetch_sql_rows(folder, HOURLY_REQUESTS_SQL)).pivot(
        index=0, columns=1, values=2
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    assert members.requests.to_dict() == hourly_counts.sum(axis=1).to_dict()

    profiles = hourly_counts.div(members.requests, axis=0)
    centroids = profiles.groupby(members.cluster_id).mean()
    stored_centroids = pd.read_parquet(Path(tmp_path, "centres")).sort_values(
        "cluster_id"
    )
    assert np.allclose(np.stack(stored_centroids.centre), centroids) and set(
        centroids.index
    ) <= set(range(8))
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        range(len(members)), centroids.index.get_indexer(members.cluster_id)
    ]
    assert np.allclose(members.distance, assigned_distances)
    assert np.isclose(assigned_distances, distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@parametrize_queries("live_anomaly_scores")
def test_every_closed_window_gets_an_anomaly_score(result, folder):
    expected = fetch_sql_rows(folder, CLOSED_WINDOWS_SQL)
    assert_rows(result.select(["stream_start", "cik", "requests"]), expected)
    windows = as_pandas(result)
    assert np.isfinite(windows.score).all() and windows.anomalous.mean() < 0.1


def test_unusual_request_mix_is_anomalous_at_normal_volume(spark, tmp_path):
    def make_window_lines(start, **fields):
        return [line(start, **{"ip": f"10.0.0.c{n}"} | fields) for n in range(12)]

    days = [utc_datetime("2023-12-01 10:00:00") + timedelta(days=n) for n in range(30)]
    overrides = [{}, {"code": "503.0"}, {"crawler": "1.0"}, {"ip": "10.0.0.one"}, {}]
    live_lines = [
        text
        for n, fields in enumerate(overrides)
        for text in make_window_lines(f"1{n}:00:00", **fields)
    ]
    input_dir = write_tables(
        tmp_path,
        log_archive=to_archive_rows(
            text for day in days for text in make_window_lines(day)
        ),
        log_topic=[
            (n, None, text.encode(), 0, utc_datetime("15:00:00"))
            for n, text in enumerate(live_lines)
        ],
    )
    for _ in range(2):
        scores_df = models.live_anomaly_scores(
            spark, input_dir, store=f"{tmp_path}/store"
        )
    normal_row, *anomalous_rows = collect_sorted_rows(
        scores_df, "stream_start", "anomalous", "oddest"
    )
    assert not normal_row[1]
    assert [row[1:] for row in anomalous_rows] == [
        (True, "failures"),
        (True, "crawlers"),
        (True, "readers"),
    ]


def test_client_breadth_feature_counts_every_company(spark):
    lines = [
        line("10:00:00", cik, ip=f"reads.{n}")
        for n in (3, 500, 5000)
        for cik in range(n)
    ]
    features_df = crawlers.build_client_day_features(
        parse_valid_requests(make_lines_df(spark, lines), *crawlers.FIELDS)
    )
    assert np.exp(collect_sorted_rows(features_df, "breadth")).ravel() == pytest.approx(
        [3, 500, 5000]
    )


def test_classifier_separates_classes_with_small_feature_differences(spark, tmp_path):
    training_df = make_df(
        spark, [(n / 1000, n > 20) for n in range(41)], "x double, y boolean"
    )
    logistic.train(training_df, ["x"], "y", f"{tmp_path}/model")
    scored = collect_sorted_rows(
        logistic.score(training_df, f"{tmp_path}/model"), "y", "score"
    )
    assert max(score for y, score in scored if not y) < min(
        score for y, score in scored if y
    )


def test_failed_anomaly_training_leaves_no_partial_model_and_can_be_retried(
    spark, monkeypatch, tmp_path
):
    requests_df = parse_valid_requests(
        make_lines_df(spark, [line("10:00")]), *anomalies.NormalWindows.FIELDS
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(anomalies, "_with_score", None)
        anomalies.NormalWindows.learn(requests_df, f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()
    anomalies.NormalWindows.learn(requests_df, f"{tmp_path}/model")
    assert {path.name for path in (tmp_path / "model").iterdir()} == {
        "companies",
        "site",
    }
