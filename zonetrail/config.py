"""Load DNS collection settings from a TOML file.

::

    [dns]
    record_types = ["A", "AAAA", "MX"]
    timeout = 5.0                    # optional, like all LookupOptions fields
    nameservers = ["192.0.2.53"]

    [dns.domains]
    targets = ["example.com"]        # inline list; for large lists, use a file instead:
    # path = "hdfs:///lists/domains.txt"
    # format = "text"
"""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonetrail.schemas import INPUT_TABLES
from zonetrail.sources.clients import LookupOptions
from zonetrail.sources.inputs import TARGET_FORMATS, read_targets


class SettingsError(ValueError):
    """Raised when a settings file is malformed or incomplete."""


@dataclass(frozen=True)
class CollectionSettings:
    """Settings for a DNS collection run. Targets are either listed inline or read from ``targets_path``."""

    record_types: Sequence[str]
    options: LookupOptions = LookupOptions()
    listed_targets: Sequence[str] | None = None
    targets_path: str | None = None
    targets_format: str = "parquet"

    def __post_init__(self):
        if (self.listed_targets is None) == (self.targets_path is None):
            raise SettingsError("dns.domains needs either targets or path")
        if self.targets_format not in TARGET_FORMATS:
            raise SettingsError(
                f"dns.domains.format must be one of {', '.join(TARGET_FORMATS)}"
            )
        list_settings = {
            "dns.record_types": self.record_types,
            "dns.nameservers": self.options.nameservers,
            "dns.domains.targets": self.listed_targets or [],
        }
        for key, entries in list_settings.items():
            if not isinstance(entries, list | tuple) or not all(
                isinstance(entry, str) for entry in entries
            ):
                raise SettingsError(f"{key} must be a list of strings")

    @classmethod
    def from_toml(cls, path: str | Path) -> "CollectionSettings":
        """Load settings from a TOML file. Unknown ``[dns]`` options are rejected to catch typos."""
        text = Path(path).read_text(encoding="utf-8")
        try:
            dns_config = tomllib.loads(text).get("dns", {})
            record_types = dns_config.pop("record_types", None)
            domains_config = dns_config.pop("domains", {})
            return cls(
                record_types=record_types,
                options=LookupOptions(**dns_config),
                listed_targets=domains_config.get("targets"),
                targets_path=domains_config.get("path"),
                targets_format=domains_config.get("format", cls.targets_format),
            )
        except (TypeError, ValueError) as exc:
            raise SettingsError(f"{path}: {exc}") from exc

    def targets(self, spark: SparkSession) -> DataFrame:
        """Return the raw targets as a DataFrame with a single ``domain`` column."""
        if self.targets_path is not None:
            return read_targets(spark, self.targets_path, self.targets_format)
        return spark.createDataFrame(
            [(entry,) for entry in self.listed_targets], INPUT_TABLES["targets"]
        )
