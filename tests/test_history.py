"""Tests for state tracking and change detection against hand-computed results."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    at_minute,
    get_file_mtimes,
    create_df,
    build_history,
    build_history_rows,
    collect_rows,
    collect_task_metrics,
    write_tables,
)
from zonetrail.ingestion import derived
from zonetrail.ingestion.derived import refresh_silver
from zonetrail.operators import (
    availability,
    changes,
    incremental,
    parsing,
    runs,
    targets,
)
from zonetrail.plans import history as history_jobs
from zonetrail.sources.files import MAX_OPEN_FILES, Location

MINUTES_PER_DAY = 1440

# One lookup series: x is published, persists through a timeout and is replaced by y; then y is removed and x reappears.
LOOKUP_OUTCOMES = [
    ("ok", ["x"]),
    ("timeout", []),
    ("ok", ["x", "x"]),
    ("ok", ["y"]),
    ("noanswer", []),
    ("ok", ["x"]),
]
LOOKUPS = [
    (run, "a.test", "A", *outcome)
    for run, outcome in enumerate([*LOOKUP_OUTCOMES, ("error", [])], start=1)
]


@pytest.fixture(scope="module")
def story(spark):
    return build_history(spark, LOOKUPS)


def test_failed_lookup_is_not_treated_as_removal(story):
    assert_rows(
        changes.record_changes(story.log, story.records).select(
            "prev_run_id", "run_id", "value", "change"
        ),
        [
            (3, 4, "x", "removed"),
            (3, 4, "y", "added"),
            (4, 5, "y", "removed"),
            (5, 6, "x", "added"),
        ],
    )


def test_reappearing_value_starts_new_validity_interval(story):
    assert_rows(
        changes.record_validity_intervals(story.log, story.records).drop(
            "domain_id", "record_type"
        ),
        [
            (
                "x",
                1,
                at_minute(1 * MINUTES_PER_DAY),
                at_minute(4 * MINUTES_PER_DAY),
                2,
                False,
            ),
            (
                "y",
                4,
                at_minute(4 * MINUTES_PER_DAY),
                at_minute(5 * MINUTES_PER_DAY),
                1,
                False,
            ),
            ("x", 6, at_minute(6 * MINUTES_PER_DAY), None, 1, True),
        ],
    )


def test_validity_intervals_handle_sparse_run_ids_nulls_and_duplicates(strained_spark):
    # Synthetic rows. Run IDs span three bitmap blocks and are not chronological, and run 64 is logged twice.
    answers = {63: ["x", "", None], 64: ["x", "x", None], 200: ["x", ""], 2: ["y"]}
    run_timestamps = [
        (63, None),
        (64, at_minute(1)),
        (64, at_minute(1)),
        (200, at_minute(2)),
        (2, at_minute(3)),
    ]
    series_keys = [(1, "A"), (None, "A"), (1, None)]
    log = create_df(
        strained_spark,
        "resolution_log",
        [
            (1, run, *key, "ok", timestamp)
            for key in series_keys
            for run, timestamp in run_timestamps
        ],
    )
    run_values = [
        (run, value) for run, values in answers.items() for value in values
    ] + [(None, "z")]
    rows = [
        (1, run, *key, value, None, None)
        for key in series_keys
        for run, value in run_values
    ]
    records = create_df(strained_spark, "dns_records", rows)
    assert_rows(
        changes.record_validity_intervals(log, records),
        [
            (1, "A", "x", 63, None, at_minute(3), 4, False),
            (1, "A", None, 63, None, at_minute(2), 3, False),
            (1, "A", "", 63, None, at_minute(1), 1, False),
            (1, "A", "", 200, at_minute(2), at_minute(3), 1, False),
            (1, "A", "y", 2, at_minute(3), None, 1, True),
        ],
    )
    assert changes.record_validity_intervals(log, records.limit(0)).isEmpty()


def test_current_state_merge_processes_multiple_new_runs(spark, tmp_path):
    for n_runs in (3, 7):
        folder = write_tables(
            tmp_path / f"after-{n_runs}", **build_history_rows(LOOKUPS[:n_runs])
        )
        table = history_jobs.current_state_merge(spark, folder, str(tmp_path / "table"))
    expected = [
        ("x", at_minute(1 * MINUTES_PER_DAY), at_minute(6 * MINUTES_PER_DAY), 3, 300),
        ("y", at_minute(4 * MINUTES_PER_DAY), at_minute(4 * MINUTES_PER_DAY), 1, 300),
    ]
    assert_rows(table.drop("domain_id", "record_type"), expected)


@pytest.mark.parametrize(
    "refresh",
    [
        derived.refresh_sightings,
        derived.refresh_value_sketches,
        derived.refresh_known_values,
    ],
)
def test_incremental_refresh_rereads_only_runs_with_new_records(
    spark, story, tmp_path, monkeypatch, refresh
):
    late_rows = [
        (90, 1, 1, "A", "y", 7, at_minute(9 * MINUTES_PER_DAY)),
        (91, 1, 1, "A", "x", 7, at_minute(0)),
        (92, 3, 1, "A", "z", 7, None),
    ]
    updated_records = story.records.union(create_df(spark, "dns_records", late_rows))
    expected = collect_rows(
        refresh(updated_records, str(tmp_path / "fresh")).drop("sketch")
    )
    refresh(story.records, str(tmp_path / "kept"))

    original_of_runs = derived._of_runs
    requested_run_ids = []
    monkeypatch.setattr(
        derived,
        "_of_runs",
        lambda records, run_ids: requested_run_ids.append(run_ids)
        or original_of_runs(records, run_ids),
    )
    for _ in range(2):
        assert_rows(
            refresh(updated_records, str(tmp_path / "kept")).drop("sketch"), expected
        )
    assert requested_run_ids == [[1, 3]]


def test_refresh_silver_appends_only_missing_rows(story, tmp_path):
    refresh_silver(story.records.filter("id <= 2"), str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path / "part=0")
    for _ in range(2):
        assert_rows(
            refresh_silver(story.records, str(tmp_path)),
            collect_rows(parsing.parse_records(story.records)),
        )
    assert get_file_mtimes(tmp_path / "part=0") == initial_mtimes
    assert sorted(path.name for path in tmp_path.glob("part=[12]/run_id=*")) == [
        "run_id=3",
        "run_id=4",
        "run_id=6",
    ]


def generate_mx_records(spark, n_records, n_runs):
    """Generate synthetic MX records in a single input partition, with interleaved run IDs."""
    return spark.range(n_records, numPartitions=1).select(
        "id",
        (col("id") % n_runs).alias("run_id"),
        col("id").alias("domain_id"),
        lit("MX").alias("record_type"),
        lit(f"10 {'mail.' * 40}test.").alias("value"),
        lit(300).alias("ttl"),
        lit(at_minute(0)).alias("collected_at"),
    )


@pytest.mark.parametrize("n_runs", [3, MAX_OPEN_FILES, MAX_OPEN_FILES + 1])
def test_refresh_silver_task_memory_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, n_runs
):
    monkeypatch.setattr(derived, "RECORDS_PER_TASK", 40_000)

    def measure_peak_memory(n_records):
        records = generate_mx_records(spark, n_records, n_runs)
        folder = str(tmp_path / f"table-{n_records}")
        task_metrics = collect_task_metrics(
            spark,
            tmp_path / f"log-{n_records}",
            lambda: refresh_silver(records, folder),
        )
        assert (
            Location(spark, folder)
            .read()
            .filter(f"mx_priority = 10 AND run_id = id % {n_runs}")
            .count()
            == n_records
        )
        return max(metrics["Peak Execution Memory"] for metrics in task_metrics)

    assert measure_peak_memory(400_000) < 1.5 * measure_peak_memory(40_000)


def test_refresh_silver_backfills_many_runs_at_once(spark, tmp_path):
    for n_records in (50, 120, 120):
        records = generate_mx_records(spark, n_records, n_runs=40)
        assert_rows(
            refresh_silver(records, str(tmp_path)),
            collect_rows(parsing.parse_records(records)),
        )


def test_run_snapshot_selects_requested_or_latest_run(spark):
    history = build_history(
        spark, [(1, "old", "A", "ok", ["x"]), (2, "new", "A", "ok", ["y"])]
    )
    for run_id, name in {1: "old", None: "new"}.items():
        snapshot = runs.run_snapshot(history, run_id)
        assert collect_rows(snapshot.domains, "name") == [(name,)]
        assert [table.count() for table in snapshot.by_name().values()] == [1, 1, 1, 1]


def test_outage_detection_skips_inconclusive_runs(spark):
    statuses = [
        "nxdomain",
        "ok",
        "timeout",
        "nxdomain",
        "noanswer",
        "nxdomain",
        "ok",
        "nxdomain",
    ]
    history = build_history(
        spark,
        [(run, "a", "A", status, []) for run, status in enumerate(statuses, start=1)],
    )
    assert_rows(
        availability.find_resolution_stops(history.domains, history.log),
        [("a", 2, 4), ("a", 7, 8)],
    )
    assert_rows(
        availability.find_outage_intervals(history.domains, history.log, history.runs),
        [
            ("a", 1, 1, False, 2, 86400.0),
            ("a", 4, 2, True, 7, 3 * 86400.0),
            ("a", 8, 1, True, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("minutes_later", "expired"), [(4.9, []), (5, ["steady"]), (60, ["steady", "bare"])]
)
def test_lookups_are_scheduled_when_ttl_expires(spark, minutes_later, expired):
    second_run = {
        "steady": ("ok", ["x"]),
        "changed": ("ok", ["y"]),
        "failed": ("timeout", []),
    }
    lookups = [(1, name, "A", "ok", ["x"]) for name in second_run]
    lookups += [(2, name, "A", *outcome) for name, outcome in second_run.items()]
    history = build_history(
        spark,
        [*lookups, (2, "bare", "A", "noanswer", []), (2, "new", "MX", "ok", ["z"])],
    )
    plan = targets.expand_lookups(history.domains, ["A"])
    scheduled_df = incremental.plan_incremental_lookups(
        plan, history, as_of=at_minute(2 * MINUTES_PER_DAY + minutes_later)
    )
    always_scheduled = {reason: reason for reason in ("new", "failed", "changed")}
    assert dict(
        collect_rows(scheduled_df, "name", "reason")
    ) == always_scheduled | dict.fromkeys(expired, "expired")
