"""Incremental runs: plan only the lookups that are due and store only new or changed results."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    posexplode,
    unix_micros,
    when,
)

from zonetrail.functions.statuses import is_conclusive, record_values
from zonetrail.functions.times import SECOND, to_micros
from zonetrail.operators import sets
from zonetrail.operators.registry import domain_names, with_domain_names
from zonetrail.operators.state import in_lookup_order, last_conclusive_lookups
from zonetrail.schemas import LOOKUP_KEY, QUESTION_KEY, SERIES_KEY, History
from zonetrail.sources.scratch import materialize

DEFAULT_TTL = 3600


def plan_incremental_lookups(
    plan: DataFrame,
    history: History,
    as_of: datetime | None = None,
    default_ttl: int = DEFAULT_TTL,
) -> DataFrame:
    """Return ``name, record_type, reason`` for the planned lookups that are due.

    The reason is the first that applies: ``new`` (never queried), ``failed`` (the latest lookup was
    inconclusive), ``changed`` (its values differed from the previous conclusive lookup) or
    ``expired`` (its minimum TTL, or ``default_ttl`` if it has none, has elapsed).

    Expiry is evaluated at ``as_of``, which defaults to the latest timestamp in the log so that the
    plan is deterministic for a given history.
    """
    now = lit(as_of) if as_of else history.log.agg(F.max("resolved_at")).scalar()
    ttl_micros = coalesce("ttl", lit(default_ttl)).cast("long") * to_micros(SECOND)
    is_fresh = unix_micros("resolved_at") + ttl_micros > unix_micros(now)
    reason = (
        when(col("conclusive").isNull(), "new")
        .when(~col("conclusive"), "failed")
        .when(col("changed"), "changed")
        .when(~coalesce(is_fresh, lit(False)), "expired")
    )
    latest = materialize(_latest_lookups(history.log), "last-lookups")
    state = with_domain_names(
        latest.join(
            _summarize_latest_answers(latest, history.records), SERIES_KEY, "left"
        ),
        history.domains,
    )
    return (
        plan.join(state, QUESTION_KEY, "left")
        .select(*QUESTION_KEY, reason.alias("reason"))
        .dropna(subset="reason")
    )


def _latest_lookups(log: DataFrame) -> DataFrame:
    """Return the latest lookup of each series, with the run id of the previous conclusive lookup."""
    lookup_window = in_lookup_order()
    preceding_window = lookup_window.rowsBetween(Window.unboundedPreceding, -1)
    conclusive_run_id = when(col("conclusive"), col("run_id"))
    return (
        log.select(*LOOKUP_KEY, "resolved_at", is_conclusive().alias("conclusive"))
        .withColumns(
            {
                "prev_run_id": last(conclusive_run_id, ignorenulls=True).over(
                    preceding_window
                ),
                "next_run_id": lead("run_id").over(lookup_window),
            }
        )
        .filter(col("next_run_id").isNull())
        .drop("next_run_id")
    )


def _summarize_latest_answers(latest: DataFrame, records: DataFrame) -> DataFrame:
    """Return a ``changed`` flag and the minimum ``ttl`` for the latest lookup of each series."""
    both_runs = posexplode(array("prev_run_id", "run_id")).alias("side", "run_id")
    lookups_to_compare = latest.filter("conclusive").select(
        *SERIES_KEY, col("prev_run_id").isNotNull().alias("has_prev"), both_runs
    )
    answers = records.join(lookups_to_compare, LOOKUP_KEY).withColumn(
        "is_new", col("side") == 1
    )
    new_ttl = F.min(when(col("is_new"), col("ttl"))).alias("ttl")
    return (
        sets.flag_set_membership(answers, [*SERIES_KEY, "has_prev"], new_ttl)
        .groupBy(*SERIES_KEY)
        .agg(
            bool_or(col("has_prev") & sets.differs()).alias("changed"),
            F.min("ttl").alias("ttl"),
        )
    )


def lookup_deltas(results: DataFrame, history: History) -> DataFrame:
    """Compare incoming results with the history's current state, as ``name, record_type, status, delta, stored``.

    ``delta`` is ``failed``, ``new``, ``changed`` or ``same``. ``stored`` holds the sorted values to
    persist for new and changed lookups, and is empty otherwise.
    """
    baselines = last_conclusive_lookups(history.log).join(
        domain_names(history.domains), "domain_id"
    )
    incoming = results.select(*QUESTION_KEY, "status", record_values().alias("values"))
    incoming = materialize(
        incoming.join(baselines, QUESTION_KEY, "left"), "fresh-results"
    )
    comparable = incoming.filter(is_conclusive() & col("run_id").isNotNull())
    new_values = comparable.select(
        *QUESTION_KEY, explode("values").alias("value"), lit(True).alias("is_new")
    )
    old_values = history.records.join(comparable, LOOKUP_KEY).select(
        *QUESTION_KEY, "value", lit(False)
    )
    differences = sets.flag_set_membership(
        new_values.union(old_values), QUESTION_KEY
    ).filter(sets.differs())
    changed_keys = differences.select(
        *QUESTION_KEY, lit(True).alias("changed")
    ).distinct()
    delta = (
        when(~is_conclusive(), "failed")
        .when(col("run_id").isNull(), "new")
        .when(col("changed"), "changed")
        .otherwise("same")
    )
    values_to_store = when(delta.isin("new", "changed"), col("values")).otherwise(
        array()
    )
    return incoming.join(changed_keys, QUESTION_KEY, "left").select(
        *QUESTION_KEY, "status", delta.alias("delta"), values_to_store.alias("stored")
    )
