"""Parse raw record values into typed tables: hosts, TXT content, SPF policies and DKIM keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    posexplode,
    when,
)

from zonetrail.functions import mail, rdata
from zonetrail.operators.registry import join_all_domains
from zonetrail.operators.skew import salted_join
from zonetrail.operators.state import live_values
from zonetrail.sources.scratch import materialize


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed columns ``mx_priority, mx_host, target_host, txt_content, txt_kind``.

    A column is null if it does not apply to the record type or the value is malformed. No rows are dropped.
    """
    record_type = col("record_type")
    value = col("value")
    empty = lit("")
    parsed = records.withColumns(
        {
            "mx_priority": when(record_type == "MX", rdata.mx_priority(value)),
            "mx_host": nullif(when(record_type == "MX", rdata.mx_host(value)), empty),
            "target_host": nullif(
                when(record_type.isin("NS", "CNAME"), rdata.target_host(value)), empty
            ),
            "txt_content": when(record_type == "TXT", rdata.txt_content(value)),
        }
    )
    return parsed.withColumn("txt_kind", rdata.txt_kind(col("txt_content")))


def _txt_values(records: DataFrame) -> DataFrame:
    return (
        records.filter(col("record_type") == "TXT")
        .select("domain_id", "value")
        .distinct()
    )


def spf_terms(records: DataFrame) -> DataFrame:
    """Return one row per term of every SPF policy a domain has ever published. Terms are not validated."""
    value, term = col("value"), col("term")
    policies = _txt_values(records).filter(mail.is_spf(value))
    return policies.select(
        "*", posexplode(mail.spf_terms(value)).alias("position", "term")
    ).select(
        "domain_id",
        "value",
        (col("position") + 1).alias("term_no"),
        mail.spf_qualifier(term).alias("qualifier"),
        mail.spf_mechanism(term).alias("mechanism"),
        mail.spf_argument(term).alias("argument"),
    )


def dkim_keys(records: DataFrame) -> DataFrame:
    """Return every DKIM key a domain has ever published, whether it is revoked, and how many domains share it."""
    value = col("value")
    public_key = col("public_key")
    key_records = _txt_values(records).filter(mail.is_dkim(value))
    keys = key_records.withColumns(
        {
            "key_type": coalesce(mail.dkim_tag(value, "k"), lit("rsa")),
            "public_key": mail.dkim_tag(value, "p"),
        }
    )
    keys = materialize(
        keys.withColumn("revoked", public_key.eqNullSafe("")), "dkim-keys"
    )
    domain_counts = (
        keys.filter(public_key != "")
        .groupBy("public_key")
        .agg(count_distinct("domain_id").alias("n_domains_sharing"))
    )
    joined = salted_join(
        keys,
        domain_counts,
        ["public_key"],
        spread_by=["domain_id", "value"],
        how="left",
    )
    return joined.select(*keys.columns, "n_domains_sharing")


def mail_posture(domains: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``name, n_mx, null_mx, n_spf, spf_default`` for every domain, from its current MX and TXT values."""
    value = col("value")
    is_mx = col("record_type") == "MX"
    current_values = live_values(log, records, "MX", "TXT").withColumn(
        "default", when(~is_mx & mail.is_spf(value), mail.spf_default(value))
    )
    per_domain = current_values.groupBy("domain_id").agg(
        count_if(is_mx & (value != rdata.NULL_MX)).alias("n_mx"),
        bool_or(is_mx & (value == rdata.NULL_MX)).alias("null_mx"),
        count("default").alias("n_spf"),
        when(count("default") > 1, "multiple")
        .otherwise(F.min("default"))
        .alias("spf_default"),
    )
    fill_values = {"n_mx": 0, "null_mx": False, "n_spf": 0, "spf_default": "none"}
    return join_all_domains(per_domain, domains).fillna(fill_values)
