"""Column expressions for parsing SPF policies and DKIM keys from raw TXT values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    try_element_at,
    when,
)

from zonetrail.functions.names import lowercase
from zonetrail.functions.rdata import unquote_txt

# SPF result for each form of the "all" mechanism, which applies to senders no other term matched (RFC 7208).
SPF_DEFAULTS = {
    "-all": "fail",
    "~all": "softfail",
    "?all": "neutral",
    "+all": "pass",
    "all": "pass",
}

_SPF_TERM = r"(?s)\A([-+~?]?)([^:=/]*)(.*)\z"
_SPF_REFERENCE = r"(?s)\A(?:\+?include:|redirect=)(.*)\z"


def is_spf(value: Column) -> Column:
    """Return whether the first token of the TXT value is ``v=spf1``."""
    return unquote_txt(value).rlike(r"(?i)\A *v=spf1(?: |\z)")


def starts_with_spf(value: Column) -> Column:
    """Return whether the first TXT chunk starts with the complete ``v=spf1`` token. Stricter than :func:`is_spf`."""
    return value.rlike(r'(?i)\A"v=spf1[ "]')


def spf_terms(policy: Column) -> Column:
    """Return the lowercased terms that follow the version in an SPF policy."""
    tokens = array_remove(split(lowercase(unquote_txt(policy)), " "), "")
    return F.slice(tokens, 2, length(policy))


def spf_qualifier(term: Column) -> Column:
    """Extract the term's qualifier (``+``, ``-``, ``~`` or ``?``), defaulting to ``+``."""
    return coalesce(nullif(regexp_extract(term, _SPF_TERM, 1), lit("")), lit("+"))


def spf_mechanism(term: Column) -> Column:
    """Extract the term's mechanism or modifier, such as ``include`` or ``ip4``."""
    return regexp_extract(term, _SPF_TERM, 2)


def spf_argument(term: Column) -> Column:
    """Extract the argument after the term's mechanism, or null if absent. A CIDR prefix length keeps its slash."""
    suffix = regexp_extract(term, _SPF_TERM, 3)
    return when(suffix != "", regexp_replace(suffix, r"\A[:=]", ""))


def spf_target(term: Column) -> Column:
    """Extract the target domain of an ``include`` or ``redirect`` term, or null for any other term."""
    return when(
        term.rlike(_SPF_REFERENCE),
        rtrim(regexp_extract(term, _SPF_REFERENCE, 1), lit(".")),
    )


def spf_default(policy: Column) -> Column:
    """Return the SPF result of the policy's first ``all`` mechanism, or ``unstated`` if there is none."""
    catch_all = get(
        F.filter(spf_terms(policy), lambda term: term.isin(*SPF_DEFAULTS)), 0
    )
    result_by_term = map_from_arrays(
        lit(list(SPF_DEFAULTS)), lit(list(SPF_DEFAULTS.values()))
    )
    return coalesce(try_element_at(result_by_term, catch_all), lit("unstated"))


def is_dkim(value: Column) -> Column:
    """Return whether the first tag of the TXT value is ``v=DKIM1``."""
    return _normalize_tag_list(value).rlike(r"(?i)\Av=DKIM1(?:;|\z)")


def dkim_tag(value: Column, tag: str) -> Column:
    """Extract the value of the first ``tag=`` entry in a DKIM record, or null if absent."""
    prefix = f"{tag}="
    first_match = get(
        F.filter(
            split(_normalize_tag_list(value), ";"),
            lambda entry: entry.startswith(prefix),
        ),
        0,
    )
    return substr(first_match, lit(len(prefix) + 1))


def _normalize_tag_list(value: Column) -> Column:
    return replace(replace(value, lit('"'), lit("")), lit(" "), lit(""))
