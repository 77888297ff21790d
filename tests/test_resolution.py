"""Tests for the retry policy with captured responses and DNS clients. None of them access the network."""

import sys
import threading
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import START, assert_rows, create_df, collect_rows
from zonetrail.operators.bulk import (
    build_lookup_batches,
    resolve_bulk,
    allocate_concurrency,
)
from zonetrail.operators.resolution import resolve_captured
from zonetrail.sources.clients import (
    LookupOptions,
    Reply,
    ask_in_batches,
    dnspython_client,
)

# Maps each domain to (response code per attempt, expected status).
RESPONSE_SCENARIOS = {
    "first.test": (["NOERROR", "NXDOMAIN"], "ok"),
    "second.test": (["TIMEOUT", "NOERROR"], "ok"),
    "third.test": (["TIMEOUT", "TIMEOUT", "NOERROR"], "timeout"),
    "gone.test": (["SERVFAIL", "NXDOMAIN"], "nxdomain"),
    "flaky.test": (["NXDOMAIN", "TIMEOUT"], "timeout"),
    "broken.test": (["TIMEOUT", "REFUSED"], "error"),
}
EXPECTED = [
    (name, status, [(name, 60)] if status == "ok" else [])
    for name, (_, status) in RESPONSE_SCENARIOS.items()
]


def build_lookup_plan(spark, names):
    return create_df(
        spark, "name string, record_type string", [(name, "A") for name in names]
    )


def run_lookups(client, n_lookups, options, threads):
    batch = pa.record_batch(
        {
            "name": [f"d{i}.test" for i in range(n_lookups)],
            "record_type": ["A"] * n_lookups,
        }
    )
    return pa.Table.from_batches(ask_in_batches([batch], client, options, threads))


def test_resolve_captured_uses_first_success_or_second_attempt(spark):
    responses = [
        (-10 * i - attempt, name, "A", attempt, rcode, [name], 60, None, 5, START)
        for i, (name, (rcodes, _)) in enumerate(RESPONSE_SCENARIOS.items())
        for attempt, rcode in enumerate(rcodes, start=1)
    ]
    results_df = resolve_captured(
        build_lookup_plan(spark, [*RESPONSE_SCENARIOS, "silent.test"]),
        create_df(spark, "responses", responses * 2),
    )
    assert_rows(
        results_df.select("name", "status", "records"),
        [*EXPECTED, ("silent.test", "error", [])],
    )


def test_resolve_bulk_applies_same_retry_policy(spark):
    remaining_rcodes = {
        name: list(rcodes) for name, (rcodes, _) in RESPONSE_SCENARIOS.items()
    }

    def client(name, *_):
        return Reply(remaining_rcodes[name].pop(0), [name], 60)

    results_df = resolve_bulk(
        build_lookup_plan(spark, RESPONSE_SCENARIOS),
        client,
        LookupOptions(retry_wait=0),
    )
    assert_rows(results_df.select("name", "status", "records"), EXPECTED)
    assert dict(collect_rows(results_df, "name", "tries")) == dict.fromkeys(
        RESPONSE_SCENARIOS, 2
    ) | {"first.test": 1}


@pytest.mark.parametrize(
    ("options", "seen"),
    [
        (LookupOptions(), "5.0 []"),
        (
            LookupOptions(10.0, ["192.0.2.1", "192.0.2.2"]),
            "10.0 ['192.0.2.1', '192.0.2.2']",
        ),
    ],
)
def test_timeout_and_nameservers_are_passed_to_client(spark, options, seen):
    def client(name, record_type, timeout, nameservers):
        return Reply("NOERROR", [f"{timeout} {list(nameservers)}"], 1)

    assert_rows(
        resolve_bulk(build_lookup_plan(spark, ["a.test"]), client, options).select(
            "records"
        ),
        [([(seen, 1)],)],
    )


def test_reusing_results_does_not_repeat_lookups(spark):
    results_df = resolve_bulk(
        build_lookup_plan(spark, RESPONSE_SCENARIOS),
        lambda *_: Reply("NOERROR", [str(time.time_ns())], 1),
    )
    assert_rows(results_df, collect_rows(results_df))


def test_multi_batch_plan_is_fully_resolved_and_read_once(spark):
    names = [f"d{i}.test" for i in range(100)]
    lookup_args = (
        build_lookup_plan(spark, names),
        lambda *_: Reply("NOERROR", ["x"]),
        LookupOptions(max_concurrency=2, wave_size=40),
    )
    assert_rows(
        resolve_bulk(*lookup_args).select("name", "status"),
        [(name, "ok") for name in names],
    )
    batches = build_lookup_batches(*lookup_args)
    files = [file for batch in batches for file in batch.inputFiles()]
    assert (
        len(files) == len(set(files)) and max(batch.count() for batch in batches) <= 40
    )


def test_client_exception_fails_job(spark):
    def client(*_):
        raise RuntimeError("misconfigured client")

    with pytest.raises(Exception, match="misconfigured client"):
        resolve_bulk(build_lookup_plan(spark, ["a.test"]), client)


def test_retry_delays_are_applied_concurrently():
    call_times = {}

    def client(name, *_):
        call_times.setdefault(name, []).append(time.time())
        return Reply("TIMEOUT")

    start_time = time.time()
    run_lookups(client, 200, LookupOptions(retry_wait=0.2), threads=2)
    assert min(second - first for first, second in call_times.values()) > 0.199
    assert time.time() - start_time < 5


def test_task_runs_configured_number_of_threads_concurrently():
    barrier = threading.Barrier(4, timeout=30)
    thread_ids = set()

    def client(*_):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return Reply("NOERROR", ["192.0.2.1"], 1)

    assert run_lookups(client, 40, LookupOptions(), threads=4).num_rows == 40
    assert len(thread_ids) == 4


@pytest.mark.parametrize("cores", [1, 8, 8000])
@pytest.mark.parametrize("limit", [1, 7, 256, 100_000])
def test_concurrency_is_near_limit_without_exceeding_it(limit, cores):
    tasks, threads = allocate_concurrency(limit, cores)
    assert limit / 2 < tasks * threads <= limit


def test_dnspython_client_converts_dns_exceptions_to_replies(monkeypatch):
    # Stub the parts of dnspython that the client uses.
    dns_error = type("DNSException", (Exception,), {})
    nxdomain_error = type("NXDOMAIN", (dns_error,), {})
    timeout_error = type("Timeout", (dns_error,), {})
    rrset = type("RRset", (list,), {"ttl": 30})(
        [SimpleNamespace(to_text=lambda: "192.0.2.1")]
    )
    outcomes = {
        "ok": rrset,
        "bare": None,
        "gone": nxdomain_error(),
        "slow": timeout_error(),
        "bad": dns_error(),
        "bug": KeyError(),
    }
    calls = []

    class Resolver:
        def __init__(self, configure):
            self.nameservers = ["system"] if configure else []

        def resolve(self, name, record_type, lifetime, raise_on_no_answer):
            calls.append((self.nameservers, lifetime))
            if isinstance(outcomes[name], Exception):
                raise outcomes[name]
            return SimpleNamespace(rrset=outcomes[name])

    dns = SimpleNamespace(
        exception=SimpleNamespace(DNSException=dns_error, Timeout=timeout_error),
        resolver=SimpleNamespace(Resolver=Resolver, NXDOMAIN=nxdomain_error),
    )
    for name, module in {
        "dns": dns,
        "dns.exception": dns.exception,
        "dns.resolver": dns.resolver,
    }.items():
        monkeypatch.setitem(sys.modules, name, module)

    assert dnspython_client("ok", "A", 2.0, ["192.0.2.53"]) == Reply(
        "NOERROR", ["192.0.2.1"], 30
    )
    replies = [
        dnspython_client(name, "A", 5.0, ()) for name in ("bare", "gone", "slow", "bad")
    ]
    assert replies == [
        Reply("NOERROR"),
        Reply("NXDOMAIN"),
        Reply("TIMEOUT"),
        Reply("DNSException"),
    ]
    assert calls[:2] == [(["192.0.2.53"], 2.0), (["system"], 5.0)]
    with pytest.raises(KeyError):
        dnspython_client("bug", "A", 5.0, ())
