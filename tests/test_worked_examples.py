"""Tests that run jobs on small tables and compare the output with hand-calculated results."""

from datetime import timedelta

import pytest

from tests.support import (
    START,
    assert_rows,
    at_minute,
    build_history_rows,
    collect_rows,
    write_tables,
)
from zonetrail.plans.catalog import JOBS

MINUTES_PER_DAY = 1440


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on a history built from lookups, plus optional extra rows per table."""

    def run_job(job_name, lookups=(), **extra_rows):
        tables = build_history_rows(lookups)
        tables |= {
            name: [*tables.get(name, []), *rows] for name, rows in extra_rows.items()
        }
        return JOBS[job_name](spark, write_tables(tmp_path / job_name, **tables))

    return run_job


def make_answer_lookups(record_type, **answers_by_domain):
    """Build lookups from each domain's per-run answers, starting at run 1. None represents a timeout."""
    return [
        (
            run_id,
            name,
            record_type,
            "timeout" if answers is None else "ok",
            answers or [],
        )
        for name, answers_per_run in answers_by_domain.items()
        for run_id, answers in enumerate(answers_per_run, start=1)
    ]


def make_status_lookups(record_type, **statuses_by_domain):
    """Build lookups with no answers from each domain's space-separated statuses, starting at run 1."""
    rows = (
        (name, *pair)
        for name, statuses in statuses_by_domain.items()
        for pair in enumerate(statuses.split(), start=1)
    )
    return [(run_id, name, record_type, status, []) for name, run_id, status in rows]


def response(
    response_id, rcode, elapsed_ms=1, name="a", attempt=1, resolver=None, minute=0
):
    return (
        response_id,
        name,
        "A",
        attempt,
        rcode,
        None,
        None,
        resolver,
        elapsed_ms,
        None if minute is None else at_minute(minute),
    )


def test_run_summary_and_partial_runs(run):
    lookups = [
        (1, "a", "NS", "ok", "xx"),
        (1, "a", "ns", "noanswer", ""),
        (1, "b", "NS", "nxdomain", ""),
    ]
    extra_rows = {
        "runs": [
            (2, at_minute(5), None),
            (3, None, None),
            (4, START, START + timedelta(seconds=1.5)),
        ],
        "resolution_log": [
            (8, 2, 1, "A", "OK", at_minute(6)),
            (9, 2, 1, "MX", "ok", None),
            (10, 99, 1, "A", "ok", START),
        ],
    }
    assert_rows(
        run("run_summary", lookups, **extra_rows),
        [
            (1, 2, 2, 3, 2, 1, 60.0),
            (2, 1, 2, 2, 0, 1, None),
            (3, 0, 0, 0, 0, 0, None),
            (4, 0, 0, 0, 0, 0, 1.5),
        ],
    )
    assert_rows(
        run("partial_runs", lookups, **extra_rows),
        [(2, at_minute(5), 1, 2, at_minute(6)), (3, None, 0, 0, None)],
    )


def test_coverage_gaps(run):
    lookups = [
        (1, "a", "NS", "ok", "x"),
        (1, "a", "TXT", "ok", "x"),
        (1, "b", "MX", "noanswer", ""),
    ]
    result_df = run(
        "coverage_gaps", lookups, record_types=list(enumerate(["NS", "ns", "MX", "MX"]))
    )
    assert_rows(
        result_df, [("record_type", "ns"), ("record_type", "MX"), ("domain", "b")]
    )


def test_records_per_domain_sums_across_ids_with_same_name(run):
    extra_rows = {
        "domains": [(8, "a", START), (9, "b", START)],
        "dns_records": [(8, 1, 8, "A", "z", 1, START)],
    }
    assert collect_rows(
        run("records_per_domain", make_answer_lookups("A", a=["xy"]), **extra_rows)
    ) == [("a", 3), ("b", 0)]


def test_integrity_audit_reports_violations_for_every_check(run):
    valid_record = (1, 1, 1, "A", "x", 1, START)
    bad_records = [
        valid_record,
        valid_record,
        (None, None, None, None, None, 1, START),
        (2, 7, 7, "A", "x", 1, START),
    ]
    log_rows = [
        (1, 1, 1, "A", "ok", START),
        (1, 1, 1, "MX", "ok", START),
        (1, 7, 1, "A", "OK", START),
    ]
    log_rows += [
        (2, 1, 7, "A", "refused", START),
        (None, None, None, None, None, START),
        (3, 1, None, "A", "error", START),
    ]
    result_df = run(
        "integrity_audit",
        runs=[(1, START, START)] * 3 + [(None, START, None)] * 2,
        domains=[
            (1, "a", START),
            (1, "a", START),
            (2, "a", START),
            (None, None, START),
        ],
        dns_records=bad_records,
        staged_records=bad_records * 3,
        resolution_log=log_rows,
    )
    fact_checks = "null_id null_run_id null_domain_id null_record_type orphan_run_id orphan_domain_id".split()
    log_violations = {
        "unique_id": 2,
        "null_domain_id": 2,
        "null_status": 1,
        "unknown_status": 2,
        "ok_without_records": 1,
    }
    expected = {
        "runs": {"null_id": 2, "unique_id": 2},
        "domains": {"null_id": 1, "unique_id": 1, "null_name": 1, "unique_name": 2},
        "dns_records": dict.fromkeys([*fact_checks, "null_value", "unique_id"], 1)
        | {"records_without_ok": 2},
        "staged_records": dict.fromkeys([*fact_checks, "null_value"], 3)
        | {"unique_id": 7},
        "resolution_log": dict.fromkeys(fact_checks, 1) | log_violations,
    }
    assert sum(map(len, expected.values())) == 33
    assert_rows(
        result_df,
        [
            (table, *check)
            for table, checks in expected.items()
            for check in checks.items()
        ],
    )


def test_shared_nameserver_members(run):
    lookups = make_answer_lookups(
        "NS", a=[["ns.", "ns."], None, ["ns."]], b=[["NS."], ["ns.", "own."], ["own."]]
    )
    assert_rows(
        run("shared_nameserver_members", lookups),
        [("ns.", "a", 2, 2, 1, 3), ("ns.", "b", 2, 1, 2, 2)],
    )


def test_failure_spikes(run):
    lookups = make_status_lookups(
        "A",
        a="error timeout OK",
        b="ok nxdomain error",
        c="noanswer ok error",
        d="ok ok error",
    )
    assert_rows(
        run("failure_spikes", lookups),
        [
            (1, "A", 4, 1, 0.25, None, False),
            (2, "A", 4, 2, 0.5, 0.25, False),
            (3, "A", 4, 4, 1.0, 0.375, True),
        ],
    )


def test_resolver_health_and_timeout_tradeoff(run):
    responses = [response(1, "NOERROR", 250)] * 2 + [
        response(2, "NXDOMAIN", 600, attempt=2, minute=59)
    ]
    responses += [
        response(3, "TIMEOUT", 5000),
        response(4, None, 100),
        response(5, "NOERROR", 10, minute=None),
    ]
    responses += [response(6, "noerror", None, resolver="192.0.2.1", minute=60)]
    assert_rows(
        run("resolver_health", responses=responses),
        [
            ("system", at_minute(0), 4, 1, 1, 1, 250, 5000),
            ("192.0.2.1", at_minute(60), 1, 0, 0, 1, None, None),
        ],
    )
    short_timeout_rows = [(250, 2, 1, 2 / 3, 860), (500, 2, 1, 2 / 3, 1360)]
    long_timeout_rows = [
        (1000, 3, 0, 1.0, 1960),
        (2000, 3, 0, 1.0, 2960),
        (5000, 3, 0, 1.0, 5960),
    ]
    assert_rows(
        run("timeout_tradeoff", responses=responses),
        short_timeout_rows + long_timeout_rows,
    )


def test_lookup_error_causes(run):
    max_length_label = "x" * 63
    names = [
        "a..b",
        f"{max_length_label}x",
        max_length_label,
        "",
        "failing",
        "refusing",
        "odd",
        "slow",
    ]
    responses = [
        response(1, "REFUSED", name="a..b"),
        response(2, "TIMEOUT", name="failing"),
        response(3, None, name="odd"),
    ]
    responses += [
        response(4, "SERVFAIL", name="failing", attempt=2, resolver="r"),
        response(5, "REFUSED", name="refusing"),
    ]
    responses += [
        response(6, "SERVFAIL", name="slow"),
        response(7, "TIMEOUT", name="slow", attempt=2),
    ]
    result_df = run(
        "lookup_error_causes",
        targets=list(zip(names)),
        record_types=[(1, "A")],
        responses=responses,
    )
    assert_rows(
        result_df.drop("record_type"),
        [
            ("a..b", "malformed_name", "REFUSED", None),
            (f"{max_length_label}x", "malformed_name", None, None),
            (max_length_label, "no_response", None, None),
            ("", "no_response", None, None),
            ("failing", "server_failure", "SERVFAIL", "r"),
            ("refusing", "refused", "REFUSED", None),
            ("odd", "other", None, None),
        ],
    )


def test_run_diff(run):
    lookups = make_answer_lookups(
        "A",
        same=["xy", "yxx"],
        changed=["xy", "yzw"],
        failed=["x", None],
        dropped=["x"],
    )
    lookups += [
        (2, "joined", "A", "ok", "x"),
        *make_status_lookups("A", twice="noanswer timeout"),
    ]
    lookups += [(2, "twice", "A", "nxdomain", "")]
    assert_rows(
        run("run_diff", lookups, runs=[(3, START, None)]).drop("record_type"),
        [
            (1, "ok", "ok", "same", 0, 0),
            (2, "ok", "ok", "changed", 2, 1),
            (3, "ok", "timeout", "unknown", None, None),
            (4, "ok", None, "only_old", None, None),
            (5, None, "ok", "only_new", None, None),
            (6, "noanswer", "nxdomain", "changed", 0, 0),
        ],
    )


def test_answers_at_verdict_time(run):
    lookups = make_answer_lookups("A", a=["yxy", None]) + [
        (3, "a", "A", "nxdomain", "")
    ]
    verdicts = [
        (1, 0, at_minute(1)),
        (1, 0, at_minute(2 * MINUTES_PER_DAY)),
        (1, 1, at_minute(2 * MINUTES_PER_DAY)),
        (1, 1, at_minute(3 * MINUTES_PER_DAY)),
        (1, 1, None),
    ]
    assert_rows(
        run("answers_at_verdict_time", lookups, domain_labels=verdicts),
        [
            (1, at_minute(1), None, None, None, None),
            (
                1,
                at_minute(2 * MINUTES_PER_DAY),
                1,
                "ok",
                at_minute(MINUTES_PER_DAY),
                ["x", "y"],
            ),
            (
                1,
                at_minute(3 * MINUTES_PER_DAY),
                3,
                "nxdomain",
                at_minute(3 * MINUTES_PER_DAY),
                [],
            ),
        ],
    )


def test_address_rotation(run):
    lookups = make_answer_lookups(
        "A", moving=["xy", None, "yz", "zyy"], still=["x", "x"], once=["x"]
    )
    assert_rows(
        run("address_rotation", lookups),
        [("moving", 3, 3, 1, 1 / 3), ("still", 2, 1, 0, 0.0)],
    )


def test_primary_mx_changes(run):
    lookups = make_answer_lookups(
        "MX", a=[["10 a.", "9 B."], ["9 b"], ["broken"], ["5 d.", "5 c."], ["0 ."]]
    )
    assert_rows(
        run("primary_mx_changes", lookups),
        [("a", 2, 4, "b", "c"), ("a", 4, 5, "c", "")],
    )


def test_nameserver_migrations_and_provider_concentration(run):
    lookups = make_answer_lookups(
        "NS",
        moved=[["1.old.net."], ["1.NEW.net.", "x.1.other.net"]],
        too=[["1.old.net.", "2.old.net."], ["new.net"]],
        gained=[["1.old.net."], ["2.old.net.", "1.new.net."]],
    )
    assert_rows(
        run("nameserver_migrations", lookups),
        [("old.net", "new.net", 2, 2), ("old.net", "other.net", 1, 1)],
    )
    second_run_rows = [
        (2, "new.net", 3, 1, 1.0, 1),
        (2, "old.net", 1, 0, 1 / 3, 2),
        (2, "other.net", 1, 0, 1 / 3, 2),
    ]
    assert_rows(
        run("provider_concentration", lookups),
        [(1, "old.net", 3, 3, 1.0, 1), *second_run_rows],
    )


def test_ipv6_adoption_by_run(run):
    lookups = make_status_lookups(
        "AAAA",
        gains="noanswer timeout ok",
        loses="ok error nxdomain",
        keeps="ok error ok",
    )
    assert_rows(
        run("ipv6_adoption_by_run", lookups),
        [(1, 3, 2, 2 / 3, 0, 0), (2, 0, 0, None, 0, 0), (3, 3, 2, 2 / 3, 1, 1)],
    )


def test_infrastructure_clusters(run):
    lookups = make_answer_lookups(
        "A", b=["x"], a=["xy"], c=["yz"]
    ) + make_answer_lookups("NS", a=["m"], d=["x"])
    lookups += make_answer_lookups("NS", **{f"mass{i}": ["m"] for i in range(10)})
    verdicts = [(1, 1, START), (1, 1, START), (2, 0, START), (4, 1, START)]
    assert_rows(
        run("infrastructure_clusters", lookups, domain_labels=verdicts),
        [("a", 3, 2, 1)],
    )


def test_risk_propagation(run):
    # The shared address's score equals the mean of 1 and 0 in every iteration.
    lookups = make_answer_lookups(
        "A", bad=["x"], neighbour=["x"], apart=["y"], bare=[None]
    )
    assert_rows(
        run(
            "risk_propagation",
            lookups,
            domain_labels=[(1, 1, START), (1, 0, START), (4, 1, None)],
        ),
        [
            ("bad", True, 0.575),
            ("neighbour", False, 0.425),
            ("apart", False, 0.0),
            ("bare", True, 1.0),
        ],
    )


def test_stream_stopped_resolving(run):
    events = [
        (1, "nxdomain", 0),
        (2, "ok", 10),
        (3, "timeout", 20),
        (5, "nxdomain", 30),
        (4, "ok", 30),
        (6, "ok", 5),
    ]
    feed_rows = [
        (result_id, 1, "a", "A", status, None, at_minute(minute))
        for result_id, status, minute in events * 2
    ]
    assert_rows(
        run("stream_stopped_resolving", lookup_results=feed_rows),
        [
            ("a", 6, "recovered", at_minute(5), at_minute(0)),
            ("a", 5, "stopped", at_minute(30), at_minute(30)),
        ],
    )


def test_stream_new_values(run):
    events = [
        (1, "a", "ok", "xyy", 9),
        (2, "a", "ok", "y", 4),
        (3, "a", "OK", "z", 1),
        (4, "b", "ok", "x", 2),
    ]
    feed_rows = [
        (n, 1, name, "A", status, [(v, 1) for v in values], at_minute(minute))
        for n, name, status, values, minute in events
    ]
    assert_rows(
        run(
            "stream_new_values",
            make_answer_lookups("A", a=["x"]) + make_answer_lookups("MX", a=["y"]),
            lookup_results=feed_rows * 2,
        ),
        [
            ("a", "A", "y", True, at_minute(4), 2),
            ("b", "A", "x", False, at_minute(2), 1),
        ],
    )
