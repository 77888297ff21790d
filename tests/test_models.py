"""Tests that models are accurate on held-out data and that it does not leak into scores."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from tests.support import (
    START,
    assert_rows,
    create_df,
    build_history,
    collect_rows,
    run_sql,
)
from zonetrail import HistoryStore
from zonetrail.functions.rdata import STANDARD_TYPES
from zonetrail.models import anomalies, embeddings, forecasts, malicious, segments
from zonetrail.plans import learning
from zonetrail.plans.catalog import JOBS
from zonetrail.plans.sql import load_statement


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def history(spark, folder):
    return HistoryStore(spark, folder).history()


def brute_force_auc(scores_df, label_col):
    rows = collect_rows(scores_df, label_col, "score")
    positive, negative = (
        np.array([score for label, score in rows if label == target_label])
        for target_label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative[None, :]).mean() + 1) / 2


def assert_same_scores(first, second, *key_cols):
    first_scores, second_scores = (
        {row[:-1]: row[-1] for row in collect_rows(result.scores, *key_cols, "score")}
        for result in (first, second)
    )
    assert first_scores == second_scores


def distinct_counts_sql(*record_types):
    return ", ".join(
        f"ln(1 + count(DISTINCT value) FILTER (record_type = '{record_type}'))"
        for record_type in record_types
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ == learning.__name__]
)
def test_models_handle_edge_cases_and_empty_tables(spark, awkward_dir, empty_dir, name):
    result = JOBS[name](spark, awkward_dir).drop("label").toPandas()
    assert len(result) and not result.isna().any(axis=None)
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_classifier_meets_auc_threshold_without_label_leakage(spark, folder, history):
    labels_df = spark.read.parquet(f"{folder}/domain_labels.parquet")
    result = malicious.classify_domains(history, labels_df, learning.VERDICT_TEST_FROM)
    splits_sql = """
        SELECT name,
               CASE WHEN count(malicious) = 0 THEN 'unlabelled'
                    WHEN max(labelled_at) >= '2025-03-16' THEN 'test' ELSE 'train' END,
               max(malicious)
        FROM domains LEFT JOIN domain_labels ON domain_id = id GROUP BY name
    """
    assert_rows(result.scores.drop("score"), collect_rows(run_sql(splits_sql, folder)))
    assert result.held_out_auc == pytest.approx(
        brute_force_auc(result.scores.where("split = 'test'"), "label")
    )
    assert result.held_out_auc > 0.8

    is_held_out = col("labelled_at") >= lit(learning.VERDICT_TEST_FROM)
    flipped_labels_df = labels_df.withColumn(
        "malicious", when(is_held_out, 1 - col("malicious")).otherwise(col("malicious"))
    )
    assert_same_scores(
        result,
        malicious.classify_domains(
            history, flipped_labels_df, learning.VERDICT_TEST_FROM
        ),
        "name",
    )


def test_single_class_labels_produce_constant_scores(spark):
    history = build_history(
        spark, [(1, "a.test", "A", "ok", ["x"]), (1, "b-1.test", "A", "nxdomain", [])]
    )
    labels_df = create_df(spark, "domain_labels", [(1, 0, None)])
    result = malicious.classify_domains(history, labels_df, START)
    assert (collect_rows(result.scores, "score"), result.held_out_auc) == (
        [(0.5,), (0.5,)],
        None,
    )


def test_outage_forecast_uses_only_data_before_cutoff(folder, history):
    result = forecasts.forecast_stops(history, learning.FORECAST_CUTOFF)
    outcomes_sql = f"""
        SELECT name, bool_or(NOT is_up AND NOT is_past)
        FROM ({load_statement("domain_availability")})
        JOIN (SELECT id AS run_id, coalesce(started_at < '2025-03-17', false) AS is_past FROM runs) USING (run_id)
        GROUP BY name
        HAVING arg_max(is_up, run_id) FILTER (is_past)
    """
    assert_rows(
        result.scores.drop("score"), collect_rows(run_sql(outcomes_sql, folder))
    )
    assert result.held_out_auc == pytest.approx(
        brute_force_auc(result.scores, "stopped")
    )
    assert result.held_out_auc > 0.7

    past_runs_df = history.runs.where(col("started_at") < lit(learning.FORECAST_CUTOFF))
    is_past_run = col("run_id").isin([run.id for run in past_runs_df.collect()])
    truncated_history = replace(
        history,
        log=history.log.where(is_past_run),
        records=history.records.where(is_past_run),
    )
    assert_same_scores(
        result,
        forecasts.forecast_stops(truncated_history, learning.FORECAST_CUTOFF),
        "name",
    )


def test_segments_are_compact_and_report_distance_to_centroid(folder, history):
    sql = f"SELECT name, {distinct_counts_sql(*STANDARD_TYPES)} FROM ({load_statement('named_records')}) GROUP BY name"
    profiles = run_sql(sql, folder).to_pandas().set_index("name")
    actual = (
        segments.profile_segments(history.domains, history.records)
        .toPandas()
        .set_index("name")
    )
    assert sorted(actual.index) == sorted(profiles.index) and set(
        actual.segment
    ) <= set(range(8))

    actual = actual.loc[profiles.index]
    offsets = profiles - profiles.groupby(actual.segment).transform("mean")
    assert np.allclose(actual.distance, np.linalg.norm(offsets, axis=1))
    assert list(actual.segment_size) == list(
        actual.segment.map(Counter(actual.segment))
    )
    assert (actual.distance**2).sum() < 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_kinds", [1, 3])
def test_few_distinct_profiles_get_separate_segments(spark, n_kinds):
    history = build_history(
        spark,
        [(1, f"d{n}", "A", "ok", list("xyz"[: 1 + n % n_kinds])) for n in range(12)],
    )
    segments_df = segments.profile_segments(history.domains, history.records)
    assert_rows(
        segments_df.select("segment_size", "distance"), [(12 // n_kinds, 0.0)] * 12
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, awkward_dir):
    sql = f"""
        SELECT name, {distinct_counts_sql("A", "NS", "MX")}, ln(1 + avg(ttl)), 1 - max(success_rate)
        FROM ({load_statement("named_records")}) JOIN ({load_statement("resolution_success_rate")}) USING (name)
        GROUP BY name
    """
    features = run_sql(sql, awkward_dir).to_pandas().set_index("name").dropna()
    centred = (features - features.mean()).to_numpy()
    expected = (
        (centred @ np.linalg.pinv(centred.T @ centred / len(features))) * centred
    ).sum(axis=1)
    actual = dict(collect_rows(learning.domain_anomaly_scores(spark, awkward_dir)))
    assert actual == pytest.approx(dict(zip(features.index, expected)))


def test_mean_anomaly_score_equals_rank_of_singular_covariance(spark):
    lookups = [
        (1, f"d{n}", record_type, "ok", list("wxyz"[: 1 + n % 4]))
        for n in range(9)
        for record_type in ("A", "NS")
    ]
    history = build_history(spark, lookups)
    scores_df = anomalies.anomaly_scores(history.domains, history.log, history.records)
    assert scores_df.agg(avg("score")).first()[0] == pytest.approx(1)


def test_embeddings_cluster_synthetic_domains_by_operator(spark):
    rng = random.Random(0)
    lookups = [
        (
            1,
            f"{operator}/{i}",
            "A",
            "ok",
            ["mass", *(f"{operator}.{n}" for n in rng.sample(range(6), 3))],
        )
        for operator in range(20)
        for i in range(10)
    ]
    history = build_history(
        spark,
        [*lookups, (1, "alone", "A", "ok", ["own"]), (1, "bare", "A", "timeout", [])],
    )
    vectors = dict(
        collect_rows(
            embeddings.domain_embeddings(history.domains, history.records),
            "name",
            "embedding",
        )
    )
    assert vectors.pop("alone") == vectors.pop("bare") == (0.0,) * 32

    operators = np.array([name.split("/")[0] for name in vectors])
    matrix = np.array(list(vectors.values()))
    similarities = matrix @ matrix.T
    same_operator = operators[:, None] == operators[None, :]
    assert np.allclose(similarities.diagonal(), 1)
    assert (
        similarities[same_operator].mean() > similarities[~same_operator].mean() + 0.5
    )
    assert (
        operators[(similarities - 2 * np.eye(len(matrix))).argmax(axis=1)] == operators
    ).mean() > 0.98
