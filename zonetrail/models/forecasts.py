"""Predict which domains will stop resolving and which lookup results will change."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    percentile_approx,
    when,
)

from zonetrail.functions.rdata import STANDARD_TYPES
from zonetrail.functions.statuses import NXDOMAIN, OK
from zonetrail.models.behaviour import build_behaviour_features, feature_names, log_ttl
from zonetrail.models.scoring import ScoringResult, evaluate, fit_logistic_scorer
from zonetrail.operators.availability import availability
from zonetrail.operators.changes import sequence_conclusive_lookups, record_changes
from zonetrail.operators.state import in_lookup_order
from zonetrail.schemas import LOOKUP_KEY, SERIES_KEY, History
from zonetrail.sources.scratch import materialize

# Fraction of past runs used to build training features. The remaining runs provide the labels.
FEATURE_WINDOW_FRACTION = 0.5


def forecast_stops(history: History, cutoff: datetime) -> ScoringResult:
    """Return ``name, stopped, score`` for domains that were last seen up in the runs started before ``cutoff``.

    The score is the probability of being down in a later run, and ``stopped`` is the observed outcome. The
    model is trained on the same task at an earlier split point, so no future data leaks into the scores.
    """
    is_past = coalesce(col("started_at") < lit(cutoff), lit(False))
    runs = history.runs.select(col("id").alias("run_id"), is_past.alias("is_past"))
    states = materialize(availability(history.log).join(runs, "run_id"), "availability")

    past_states = states.filter("is_past")
    past_runs = runs.filter("is_past")
    split_point = (
        past_states.select("run_id")
        .distinct()
        .agg(percentile_approx("run_id", FEATURE_WINDOW_FRACTION))
    )
    is_early = col("run_id") <= lit(split_point.first()[0])
    train_df = _build_features_for_runs(history, past_runs.filter(is_early))
    scoring_df = _build_features_for_runs(history, past_runs)

    examples = train_df.join(
        _build_stop_labels(past_states.withColumn("is_past", is_early)), "domain_id"
    )
    score = fit_logistic_scorer(examples, feature_names(train_df), "stopped")
    scores = scoring_df.join(_build_stop_labels(states), "domain_id").select(
        "name", "stopped", score.alias("score")
    )
    return evaluate(scores, col("stopped"), "domains that stop resolving")


def _build_features_for_runs(history: History, runs: DataFrame) -> DataFrame:
    log, records = (
        df.join(runs, "run_id", "left_semi") for df in (history.log, history.records)
    )
    return build_behaviour_features(history.domains, log, records)


def _build_stop_labels(states: DataFrame) -> DataFrame:
    """Return ``domain_id, stopped`` for domains whose latest past state is up."""
    is_past = col("is_past")
    labels = states.groupBy("domain_id").agg(
        max_by("is_up", when(is_past, col("run_id"))).alias("was_up"),
        bool_or(~is_past & ~col("is_up")).alias("stopped"),
    )
    return labels.filter("was_up").drop("was_up")


def forecast_changes(
    log: DataFrame, records: DataFrame, min_lookups: int = 3
) -> ScoringResult:
    """Return ``domain_id, record_type, changed, score`` for series with at least ``min_lookups`` conclusive lookups.

    The last such lookup is held out. The score is the probability that its answers differ from the previous
    ones, learned from the earlier transitions of all series, and ``changed`` is the observed outcome.
    """
    transitions = materialize(_build_change_examples(log, records), "series-steps")
    features = transitions.drop(*SERIES_KEY, "position", "is_last", "changed").columns
    # The features have low cardinality, so aggregating identical examples into weights keeps the training set small.
    examples = transitions.filter(~col("is_last")).groupBy(*features, "changed").count()
    score = fit_logistic_scorer(examples, features, "changed", weight="count", l2=0.002)
    held_out = transitions.filter(col("is_last") & (col("position") >= min_lookups))
    return evaluate(
        held_out.select(*SERIES_KEY, "changed", score.alias("score")),
        col("changed"),
        "record changes",
    )


def _build_change_examples(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``changed`` label and point-in-time features for each conclusive lookup after a series' first."""
    series_window = in_lookup_order()
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    ttls = records.groupBy(*LOOKUP_KEY).agg(F.min("ttl").alias("ttl"))
    changes = (
        record_changes(log, records)
        .select(*LOOKUP_KEY, lit(True).alias("changed"))
        .distinct()
    )
    has_previous = col("position") > 1
    lookups = sequence_conclusive_lookups(
        log.join(ttls, LOOKUP_KEY, "left").join(changes, LOOKUP_KEY, "left")
    ).withColumn("changed", has_previous & col("changed").isNotNull())
    # Additive smoothing gives a rate of 0.5 to a series with no earlier transitions.
    change_rate = (count_if("changed").over(prior_window) + 0.5) / (
        count_if(has_previous).over(prior_window) + 1
    )
    features = {
        "change_odds": F.round(F.log(change_rate / (1 - change_rate)), 1),
        "ever_changed": bool_or("changed").over(prior_window),
        "just_changed": lag("changed").over(series_window),
        "was_ok": lag("status").over(series_window) == OK,
        "was_gone": lag("status").over(series_window) == NXDOMAIN,
        "last_ttl": F.round(log_ttl(lag("ttl").over(series_window))),
        **{f"is_{rtype}": col("record_type") == rtype for rtype in STANDARD_TYPES},
    }
    numeric_features = (
        feature.cast("double").alias(name) for name, feature in features.items()
    )
    return lookups.select(
        *SERIES_KEY, "position", "is_last", "changed", *numeric_features
    ).filter(has_previous)
