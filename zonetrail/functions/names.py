"""Column expressions for domain names and hostnames."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    collate,
    exists,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    split,
    substring_index,
    transform,
)

# Unicode whitespace code point ranges, plus the information separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def lowercase(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules.

    Plain ``lower`` uses the JVM locale, so it would produce different names under a Turkish locale.
    """
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def canonical_host(host: Column | str) -> Column:
    """Lowercase the hostname and strip trailing dots."""
    return rtrim(lowercase(host), lit("."))


def normalize_name(entry: Column | str) -> Column:
    """Normalize a target list entry to a domain name without validating it.

    This is not idempotent, so apply it exactly once. Whitespace is trimmed before trailing dots are
    stripped, so ``"a.test ."`` keeps a space that a second pass would remove.
    """
    return canonical_host(btrim(entry, lit(WHITE_SPACE)))


def provider_of(nameserver: Column | str) -> Column:
    """Return the nameserver's provider, approximated by its last two labels."""
    return substring_index(canonical_host(nameserver), ".", -2)


def enclosing_names(host: Column | str) -> Column:
    """Return the hostname and all its parent domains: ``a.b.c`` gives ``[c, b.c, a.b.c]``."""
    labels = split(host, r"\.")
    return transform(
        labels, lambda _, i: call_function("substring_index", host, lit("."), -i - 1)
    )


def url_host(url: Column | str) -> Column:
    """Extract the canonical host from an absolute URL, or null if it is not a plain ASCII hostname."""
    authority = regexp_extract(url, r"\A[A-Za-z]+://([^/?#]*)", 1)
    host_and_port = substring_index(authority, "@", -1)
    host = regexp_extract(host_and_port, r"\A([A-Za-z0-9.-]*)(?::[0-9]*)?\z", 1)
    return nullif(canonical_host(host), lit(""))


def is_malformed(name: Column) -> Column:
    """Return whether a name violates DNS length limits: 253 characters in total and 1 to 63 per label.

    The empty name represents the DNS root and is valid.
    """
    has_invalid_label = exists(
        split(name, r"\."), lambda label: ~length(label).between(1, 63)
    )
    return (length(name) > 253) | ((name != "") & has_invalid_label)
