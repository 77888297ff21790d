"""Change detection for DNS records.

Failed lookups and skipped runs carry no information about the records, so they never count as removals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from zonetrail.functions.rdata import is_mx, mx_host, mx_priority
from zonetrail.functions.statuses import is_conclusive
from zonetrail.operators import sets
from zonetrail.operators.registry import with_domain_names
from zonetrail.operators.state import RECORD_KEY, in_lookup_order
from zonetrail.schemas import SERIES_KEY
from zonetrail.sources.scratch import materialize


def sequence_conclusive_lookups(log: DataFrame) -> DataFrame:
    """Return the conclusive lookups with ``position``, ``prev_run_id`` and ``is_last`` computed per series."""
    lookup_window = in_lookup_order()
    return log.filter(is_conclusive()).withColumns(
        {
            "position": row_number().over(lookup_window).cast("long"),
            "prev_run_id": lag("run_id").over(lookup_window),
            "is_last": lead("run_id").over(lookup_window).isNull(),
        }
    )


def _changed_values(transitions: DataFrame, records: DataFrame) -> DataFrame:
    return sets.changed_values(
        transitions, sets.build_presence_bitmaps(records, SERIES_KEY), SERIES_KEY
    )


def record_changes(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return every value ``added`` or ``removed`` between consecutive conclusive lookups of a series.

    The initial values of a series and TTL-only updates do not count as changes.
    """
    transitions = sequence_conclusive_lookups(log).filter(
        col("prev_run_id") != col("run_id")
    )
    changes = _changed_values(
        transitions.select(*SERIES_KEY, "position", "prev_run_id", "run_id"), records
    )
    change_type = when(col("is_added"), "added").otherwise("removed").alias("change")
    return changes.select(*SERIES_KEY, "prev_run_id", "run_id", "value", change_type)


def record_validity_intervals(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the intervals during which each value was published.

    An interval stays open until the first conclusive lookup that no longer returns the value.
    """
    # Pad each series with an empty state at both ends, so every interval has an addition and a removal.
    incoming = struct("position", "prev_run_id", "run_id", "resolved_at")
    end_sentinel = struct(
        (col("position") + 1).alias("position"),
        col("run_id").alias("prev_run_id"),
        lit(None).alias("run_id"),
        lit(None).alias("resolved_at"),
    )
    lookup_transitions = when(col("is_last"), array(incoming, end_sentinel)).otherwise(
        array(incoming)
    )
    transitions = sequence_conclusive_lookups(log).select(
        *SERIES_KEY, inline(lookup_transitions)
    )
    transitions = transitions.filter(~col("prev_run_id").eqNullSafe(col("run_id")))

    record_window = Window.partitionBy(*RECORD_KEY).orderBy("position")
    intervals = _changed_values(transitions, records).select(
        *RECORD_KEY,
        "is_added",
        col("run_id").alias("first_run_id"),
        col("resolved_at").alias("valid_from"),
        lead("resolved_at").over(record_window).alias("valid_to"),
        (lead("position").over(record_window) - col("position")).alias("n_lookups"),
        lead("run_id").over(record_window).isNull().alias("is_open"),
    )
    return intervals.filter("is_added").drop("is_added")


def run_diff(
    log: DataFrame, records: DataFrame, old_run_id: int | None, new_run_id: int | None
) -> DataFrame:
    """Compare two runs, returning both statuses and a verdict for each series logged in either.

    The verdict is ``only_new``, ``only_old``, ``unknown`` (either lookup was inconclusive),
    ``changed`` or ``same``. Only the last two include counts of added and removed values. If a run
    logged a series more than once, the row with the highest id is used.
    """
    is_old = col("run_id") == lit(old_run_id)
    is_new = col("run_id") == lit(new_run_id)
    statuses = (
        log.filter(is_old | is_new)
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("status", when(is_old, col("id"))).alias("old_status"),
            max_by("status", when(is_new, col("id"))).alias("new_status"),
        )
    )
    differences = (
        sets.flag_set_membership(
            records.filter(is_old | is_new).withColumn("is_new", is_new), SERIES_KEY
        )
        .filter(sets.differs())
        .groupBy(*SERIES_KEY)
        .agg(count_if("in_new").alias("n_added"), count_if("in_old").alias("n_removed"))
    )
    is_comparable = is_conclusive("old_status") & is_conclusive("new_status")
    verdict = (
        when(col("old_status").isNull(), "only_new")
        .when(col("new_status").isNull(), "only_old")
        .when(~is_comparable, "unknown")
        .when(
            (col("old_status") != col("new_status")) | col("n_added").isNotNull(),
            "changed",
        )
        .otherwise("same")
    )
    counts = [
        when(is_comparable, coalesce(name, lit(0))).alias(name)
        for name in ("n_added", "n_removed")
    ]
    return statuses.join(differences, SERIES_KEY, "left").select(
        *SERIES_KEY, "old_status", "new_status", verdict.alias("verdict"), *counts
    )


def address_rotation(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Compute IPv4 address rotation metrics for each domain with A records in multiple runs.

    Turnover is the Jaccard distance between consecutive runs: the share of their addresses found in only one.
    """
    addresses = records.filter(col("record_type") == "A")
    bitmaps = materialize(
        sets.build_presence_bitmaps(addresses, ["domain_id"]), "addresses"
    )
    transitions = materialize(
        sets.pair_consecutive_runs(bitmaps, ["domain_id"]), "address-steps"
    )
    # The sum of both set sizes counts unchanged addresses twice and changed addresses once.
    n_changed = count("*")
    union_size = (col("prev_size") + col("size") + n_changed) / 2
    rotations = (
        sets.changed_values(transitions, bitmaps, ["domain_id"])
        .groupBy(*transitions.columns)
        .agg((n_changed / union_size).alias("turnover"))
        .groupBy("domain_id")
        .agg(count("*").alias("n_rotations"), F.sum("turnover").alias("turnover"))
    )
    per_domain = (
        transitions.groupBy("domain_id")
        .agg(count("*").alias("n_steps"))
        .join(
            bitmaps.groupBy("domain_id").agg(
                count_distinct("value").alias("n_addresses")
            ),
            "domain_id",
        )
        .join(rotations, "domain_id", "left")
        .fillna({"n_rotations": 0, "turnover": 0.0})
    )
    return with_domain_names(per_domain, domains).select(
        "name",
        (col("n_steps") + 1).alias("n_snapshots"),
        "n_addresses",
        "n_rotations",
        (col("turnover") / col("n_steps")).alias("mean_turnover"),
    )


def primary_mx_changes(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Return changes in each domain's primary MX host, skipping runs in which it had none."""
    value = col("value")
    preference = struct(
        mx_priority(value).alias("priority"), mx_host(value).alias("host")
    )
    primary_hosts = (
        records.filter((col("record_type") == "MX") & is_mx(value))
        .groupBy("domain_id", "run_id")
        .agg(F.min(preference)["host"].alias("new_host"))
    )
    domain_window = Window.partitionBy("domain_id").orderBy("run_id")
    transitions = primary_hosts.select(
        "domain_id",
        lag("run_id").over(domain_window).alias("prev_run_id"),
        "run_id",
        lag("new_host").over(domain_window).alias("old_host"),
        "new_host",
    )
    return with_domain_names(
        transitions.filter(col("old_host") != col("new_host")), domains
    )
