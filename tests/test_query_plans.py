"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from zonetrail import HistoryStore
from zonetrail.operators.features import domain_features
from zonetrail.operators.quality import integrity_audit
from zonetrail.plans.catalog import JOBS


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory):
    store = HistoryStore.create(spark, str(tmp_path_factory.mktemp("store")))
    store.load(HistoryStore(spark, awkward_dir))
    return store.root.uri


@pytest.fixture
def plan_of(strained_spark, awkward_dir, capsys):
    def explain_job(name, data_dir=awkward_dir):
        JOBS[name](strained_spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_audit_and_features_scan_each_fact_table_twice(spark, awkward_dir, capsys):
    history = HistoryStore(spark, awkward_dir).history()
    for result_df in (
        integrity_audit(history),
        domain_features(history.domains, history.log, history.records),
    ):
        result_df.explain("formatted")
        scanned_tables = re.findall(
            r"^Location: .*/(\w+)\.parquet", capsys.readouterr().out, re.MULTILINE
        )
        assert (
            scanned_tables.count("dns_records")
            == scanned_tables.count("resolution_log")
            == 2
        )


def test_shared_nameservers_scans_tables_once_and_builds_lists_after_last_shuffle(
    strained_spark, awkward_dir, capsys
):
    result_df = JOBS["shared_nameservers"](strained_spark, awkward_dir)
    result_df.collect()
    result_df.explain("formatted")
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.rindex("ObjectHashAggregate") < final_plan.index("Exchange")
    assert final_plan.count("Scan parquet") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("ipv6_readiness")
    assert "EqualTo(record_type,AAAA)" in plan
    assert "ReadSchema: struct<domain_id:bigint,record_type:string>" in plan


@pytest.mark.parametrize("name", ["run_snapshot", "run_diff"])
def test_run_scoped_jobs_use_partition_pruning(plan_of, store_dir, name):
    scans = [
        scan
        for scan in plan_of(name, store_dir).split("\n\n")
        if "ReadSchema" in scan and "run_id" in scan
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*run_id#\d+L = \d+", scan) for scan in scans
    )
