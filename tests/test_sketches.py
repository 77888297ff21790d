"""Tests that sketch estimates match exact results within their stated error bounds."""

import pytest

from tests.support import build_history_rows, collect_rows, run_sql, write_tables
from zonetrail.plans import estimates


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples, awkward_dir, empty_dir):
    return {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def collect_by_key(table, n_key_cols):
    return {row[:n_key_cols]: row[n_key_cols:] for row in collect_rows(table)}


def test_nameserver_reach(spark, folder):
    sql = "SELECT value, count(*), count(DISTINCT domain_id) FROM dns_records WHERE record_type = 'NS' GROUP BY 1"
    exact = collect_by_key(run_sql(sql, folder), 1)
    estimated = collect_by_key(estimates.approx_nameserver_reach(spark, folder), 1)
    assert estimated == {
        key: (n_rows, pytest.approx(n_domains, rel=0.03))
        for key, (n_rows, n_domains) in exact.items()
    }


def test_distinct_values_by_run(spark, folder):
    sql = """
        SELECT run_id, record_type, count(*), count(DISTINCT value),
               (SELECT count(DISTINCT value) FROM dns_records WHERE record_type = r.record_type AND run_id <= r.run_id)
        FROM dns_records r
        GROUP BY 1, 2
    """
    exact = collect_by_key(run_sql(sql, folder), 2)
    estimated = collect_by_key(
        estimates.approx_distinct_values_by_run(spark, folder), 2
    )
    assert estimated == {
        key: (
            n_rows,
            pytest.approx(n_distinct, rel=0.03),
            pytest.approx(n_cumulative_distinct, rel=0.03),
        )
        for key, (n_rows, n_distinct, n_cumulative_distinct) in exact.items()
    }


def test_persisted_sketches_are_reused_for_earlier_runs(spark, tmp_path):
    for run_id, values in {1: ["a", ""], 2: ["", "b"]}.items():
        run_dir = write_tables(
            tmp_path / str(run_id),
            **build_history_rows([(run_id, "a.test", "TXT", "ok", values)])
        )
        estimated_df = estimates.approx_distinct_values_by_run(
            spark, run_dir, str(tmp_path / "sketches")
        )
    assert sorted(collect_rows(estimated_df)) == [
        (1, "TXT", 2, 2, 2),
        (2, "TXT", 2, 2, 3),
    ]


def test_ttl_quantiles(spark, folder):
    sql = "SELECT record_type, list(ttl ORDER BY ttl) FROM dns_records WHERE ttl IS NOT NULL GROUP BY 1"
    ttls = dict(collect_rows(run_sql(sql, folder)))
    estimated = collect_rows(estimates.approx_ttl_quantiles(spark, folder))
    assert len(estimated) == 7 * len(ttls)
    for record_type, percentile, n_values, ttl in estimated:
        n_below = ttls[record_type].index(ttl)
        assert n_values == len(ttls[record_type])
        assert (
            100 * n_below / n_values - 0.2
            <= percentile
            <= 100 * (n_below + ttls[record_type].count(ttl)) / n_values + 0.2
        )


def test_frequent_values(spark, folder):
    exact = collect_by_key(
        run_sql(
            "SELECT record_type, value, count(*) FROM dns_records GROUP BY ALL", folder
        ),
        2,
    )
    total = sum(count for (count,) in exact.values())
    estimated = collect_by_key(estimates.approx_frequent_values(spark, folder), 2)
    assert {
        item for item, (count,) in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for item, counts in estimated.items():
        assert exact[item][0] >= 0.001 * total
        assert counts == (pytest.approx(exact[item][0], abs=0.0005 * total), total)
