"""Jobs that plan and resolve a run's lookups without persisting anything."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.operators import incremental, reports, resolution, targets
from zonetrail.sources.inputs import read_input, read_record_types
from zonetrail.sources.store import HistoryStore


def normalize_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target list entry with its normalized name."""
    return targets.normalize_domains(read_input(spark, data_dir, "targets"))


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target list, counting the entries and distinct spellings of each name."""
    return targets.distinct_targets(read_input(spark, data_dir, "targets"))


def targets_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a target list from the hostnames of crawled pages."""
    return targets.targets_from_urls(read_input(spark, data_dir, "pages"))


def distinct_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record types that the next run will query, in order, with their historical lookup counts."""
    return reports.lookups_by_type(
        HistoryStore(spark, data_dir).log, read_record_types(spark, data_dir)
    )


def expand_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full lookup plan by pairing every target name with every configured record type."""
    names = targets.target_names(read_input(spark, data_dir, "targets"))
    return targets.expand_lookups(names, read_record_types(spark, data_dir))


def incremental_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the full plan to new, failed, changed or expired lookups, with the reason for each."""
    return incremental.plan_incremental_lookups(
        expand_lookups(spark, data_dir), HistoryStore(spark, data_dir).history()
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every captured lookup attempt with its status and records."""
    return resolution.classify_responses(read_input(spark, data_dir, "responses"))


def collapse_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse captured attempts into one result per name and record type, including unplanned lookups."""
    return resolution.collapse_retries(read_input(spark, data_dir, "responses"))


def resolve_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full plan against the captured responses, returning one result per lookup."""
    plan = expand_lookups(spark, data_dir).drop("type_position")
    return resolution.resolve_captured(plan, read_input(spark, data_dir, "responses"))


def lookup_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lookup error in the full plan as a malformed name or a resolver failure."""
    return resolution.error_causes(
        expand_lookups(spark, data_dir), read_input(spark, data_dir, "responses")
    )
