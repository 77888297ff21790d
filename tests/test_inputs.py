"""Tests for reading target lists, input tables and settings."""

import pytest

from tests.support import assert_rows, create_df, write_tables
from zonetrail.config import CollectionSettings, SettingsError
from zonetrail.sources import inputs
from zonetrail.sources.clients import LookupOptions

ENTRIES = [
    *[
        "domain",
        "Example.COM.",
        "Example.COM.",
        " padded\t",
        "   ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
    ],
    *[
        "#comment",
        "null",
        "bücher.例",
        "a\N{LINE SEPARATOR}b",
        "\x85",
        "\x1f",
        "{}",
        "x" * 100_000,
    ],
]


@pytest.mark.parametrize("file_format", inputs.TARGET_FORMATS)
def test_targets_round_trip_in_every_format(spark, tmp_path, file_format):
    rows = [(entry,) for entry in ENTRIES]
    path = str(tmp_path / "list")
    inputs.write_targets(create_df(spark, "targets", rows), path, file_format)
    assert_rows(inputs.read_targets(spark, path, file_format), rows)


def test_read_targets_selects_named_csv_column(spark, tmp_path):
    (tmp_path / "ranking.csv").write_text("rank,host\n1,example.com\n2,example.org\n")
    targets_df = inputs.read_targets(
        spark, str(tmp_path / "ranking.csv"), "csv", column="host"
    )
    assert targets_df.columns == ["domain"]
    assert_rows(targets_df, [("example.com",), ("example.org",)])


@pytest.mark.parametrize("file_format", inputs.TARGET_FORMATS)
def test_read_targets_raises_on_missing_file(spark, tmp_path, file_format):
    with pytest.raises(FileNotFoundError):
        inputs.read_targets(spark, str(tmp_path / "absent"), file_format)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_read_targets_raises_on_missing_column(spark, tmp_path, file_format):
    path = str(tmp_path / "list")
    create_df(spark, "host string", [("example.com",)]).write.format(file_format).save(
        path, header=True
    )
    with pytest.raises(inputs.MissingColumnError):
        inputs.read_targets(spark, path, file_format)


def test_read_input_raises_on_missing_column_or_table(spark, tmp_path):
    create_df(spark, "response_id long", [(1,)]).write.parquet(
        str(tmp_path / "responses.parquet")
    )
    with pytest.raises(inputs.MissingColumnError, match="rcode"):
        inputs.read_input(spark, str(tmp_path), "responses")
    with pytest.raises(FileNotFoundError):
        inputs.read_input(spark, str(tmp_path), "targets")


def test_record_types_are_deduplicated_preserving_case_and_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, record_types=[(9, "a"), (1, "MX"), (3, "MX"), (2, "A")]
    )
    assert inputs.read_record_types(spark, data_dir) == ["MX", "A", "a"]


def load_settings(tmp_path, text):
    (tmp_path / "config.toml").write_text(text)
    return CollectionSettings.from_toml(tmp_path / "config.toml")


def test_settings_default_to_five_second_timeout_and_system_resolver(spark, tmp_path):
    settings = load_settings(
        tmp_path, 'dns.record_types = ["A"]\ndns.domains.targets = ["a.test", "B.test"]'
    )
    assert (settings.options.timeout, settings.options.nameservers) == (5.0, ())
    assert_rows(settings.targets(spark), [("a.test",), ("B.test",)])


def test_settings_load_lookup_options_and_target_file(spark, tmp_path):
    (tmp_path / "list.txt").write_text("a.test\n")
    text = f"""
        [dns]
        record_types = ["MX"]
        timeout = 2
        nameservers = ["192.0.2.53"]
        domains = {{ path = "{tmp_path}/list.txt", format = "text" }}
    """
    settings = load_settings(tmp_path, text)
    assert settings.options == LookupOptions(timeout=2, nameservers=["192.0.2.53"])
    assert_rows(settings.targets(spark), [("a.test",)])


@pytest.mark.parametrize(
    "text",
    [
        "[dns",
        'dns.record_types = ["A"]',
        "dns.domains.targets = []",
        'dns = { record_types = ["A"], domains.targets = "a.test" }',
        'dns = { record_types = ["A"], domains.targets = [], timeout = 0 }',
        'dns = { record_types = ["A"], domains.targets = [], timout = 1 }',
        'dns = { record_types = ["A"], domains.path = "list", domains.format = "xml" }',
    ],
)
def test_invalid_settings_raise_settings_error(tmp_path, text):
    with pytest.raises(SettingsError, match="config.toml"):
        load_settings(tmp_path, text)
