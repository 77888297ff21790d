"""End-to-end CLI tests, from config file to reports."""

import pytest

from tests.support import START, assert_rows, write_tables
from zonetrail import HistoryStore
from zonetrail.cli import main
from zonetrail.plans.catalog import JOBS


@pytest.fixture
def collect(tmp_path):
    responses = [
        (n, name, "NS", 1, "NOERROR", ["ns.test."], 2**31 - 1, None, 5, START)
        for n, name in enumerate("ab")
    ]
    (tmp_path / "config.toml").write_text(
        'dns.record_types = ["NS"]\ndns.domains.targets = ["A.", "b", "c"]'
    )
    captured_dir = write_tables(tmp_path / "captured", responses=responses)
    return [
        "collect",
        str(tmp_path / "store"),
        "--config",
        str(tmp_path / "config.toml"),
        "--captured",
        captured_dir,
    ]


def test_collect_validate_and_run_job(spark, tmp_path, collect, capsys):
    assert main(collect) == main([*collect, "--incremental"]) == 0
    assert main(["validate", str(tmp_path / "store")]) == 0
    output = capsys.readouterr().out
    assert "Nameservers with several domains: ok, 1 rows" in output
    assert "|2|a|1|true|" in output.replace(
        " ", ""
    ) and "|2|b|1|false|" in output.replace(" ", "")

    assert (
        main(
            [
                "run",
                "run_ledger",
                str(tmp_path / "store"),
                "--result",
                str(tmp_path / "ledger"),
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "ledger")),
        [(1, True, 3, 3, 2, 1), (2, True, 0, 1, 0, 1)],
    )


def test_resume_requires_unfinished_run(spark, tmp_path, collect):
    store = HistoryStore.create(spark, str(tmp_path / "store"))
    store.start_run()
    assert main([*collect, "--resume"]) == 0
    assert store.log.count() == 3
    with pytest.raises(SystemExit, match="2"):
        main([*collect, "--resume"])


@pytest.mark.parametrize(
    "arguments",
    [
        ["collect", "{}/store", "--config", "{}/absent"],
        ["run", "run_summary", "{}/absent"],
        ["run", "absent", "{}"],
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, tmp_path, capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([argument.format(tmp_path) for argument in arguments])
    assert "absent" in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
