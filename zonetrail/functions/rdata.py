"""Column expressions for parsing A, MX, NS, CNAME and TXT record data.

Malformed input never raises an error: parsers return null and predicates return false.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

from zonetrail.functions.names import canonical_host

ADDRESS_TYPES = ("A", "AAAA")
STANDARD_TYPES = ("A", "AAAA", "MX", "TXT", "NS", "CNAME")

# A null MX record declares that a domain does not accept mail (RFC 7505).
NULL_MX = "0 ."

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z"
_MX = r"\A[0-9]{1,5} [^ ]+\z"

# A TXT value is one or more quoted chunks (RFC 1035, section 5.1). The quantifiers are possessive so
# that a value of any length is matched without recursion.
_CHUNK = r'"(?:[^"\\]++|\\.)*+"'
_TXT = rf"(?s)\A{_CHUNK}(?: {_CHUNK})*+\z"
_CHUNK_SEPARATOR = '" "'
_BYTE_ESCAPE = r"\\(?:[01][0-9][0-9]|2[0-4][0-9]|25[0-5])"
_TXT_TOKEN = rf'(?s){_CHUNK_SEPARATOR}|{_BYTE_ESCAPE}|\\.|[^"\\]++'


def is_ipv4(value: Column) -> Column:
    """Check whether the value is a dotted-quad IPv4 address without leading zeros."""
    return value.rlike(_IPV4)


def ipv4_block(address: Column) -> Column:
    """Return the /24 network of a valid IPv4 address."""
    return concat(substring_index(address, ".", 3), lit(".0/24"))


def is_mx(value: Column) -> Column:
    """Check whether the value is a priority and a host separated by a single space."""
    return value.rlike(_MX)


def mx_priority(value: Column) -> Column:
    """Extract the priority from an MX value; lower is preferred."""
    return when(is_mx(value), substring_index(value, " ", 1).try_cast("int"))


def mx_host(value: Column) -> Column:
    """Extract the canonical host from an MX value, or an empty string for a null MX record."""
    return when(is_mx(value), canonical_host(substring_index(value, " ", -1)))


def target_host(value: Column) -> Column:
    """Extract the canonical host from an NS or CNAME value."""
    return when(~value.contains(" "), canonical_host(value))


def txt_content(value: Column) -> Column:
    """Parse a TXT value, concatenating its chunks and decoding escape sequences as UTF-8."""
    inner = value.substr(lit(2), length(value) - 2)
    tokens = regexp_extract_all(inner, lit(_TXT_TOKEN), 0)
    octets = unhex(array_join(transform(tokens, _token_as_hex), ""))
    unescaped = try_validate_utf8(octets.cast("string"))
    joined = replace(inner, lit(_CHUNK_SEPARATOR), lit(""))
    return when(
        value.rlike(_TXT), when(value.contains("\\"), unescaped).otherwise(joined)
    )


def _token_as_hex(token: Column) -> Column:
    # A multibyte character can span several byte escapes, so tokens are concatenated as bytes.
    escaped = token.substr(lit(2), length(token))
    return (
        when(token == _CHUNK_SEPARATOR, "")
        .when(~token.startswith("\\"), F.hex(token))
        .when(length(escaped) == 3, lpad(F.hex(escaped.try_cast("int")), 2, "0"))
        .otherwise(F.hex(escaped))
    )


def txt_kind(content: Column) -> Column:
    """Classify the output of :func:`txt_content` as ``spf``, ``dkim`` or ``other``."""
    return (
        when(content.rlike(r"(?i)\Av=spf1(?: |\z)"), "spf")
        .when(content.rlike(r"(?i)\Av=DKIM1"), "dkim")
        .when(content.isNotNull(), "other")
    )


def unquote_txt(value: Column) -> Column:
    """Strip TXT chunk separators and quotes. Unlike :func:`txt_content`, this accepts malformed quoting."""
    return replace(replace(value, lit(_CHUNK_SEPARATOR), lit("")), lit('"'), lit(""))
