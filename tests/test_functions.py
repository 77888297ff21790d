"""Tests for column expressions. The malformed values and keys in this file are synthetic."""

import sys

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.support import at_minute, create_df, collect_rows
from zonetrail.functions import bitmaps, mail, names, rdata, statuses, times

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(expression(col("value"))))]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_whitespace_matches_python_isspace():
    assert set(names.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@few_examples
@given(
    st.lists(
        st.text(names.WHITE_SPACE + "....aZ-ÄİΣẞЖ😀\N{ZERO WIDTH SPACE}", max_size=9),
        min_size=60,
    )
)
@example(
    [
        "Example.COM",
        "example.com.",
        "  example.com  ",
        "a.org...",
        "a.org .",
        " . ",
        ".a.org",
        "ΟΔΟΣ.gr",
    ]
)
def test_normalize_name_trims_lowercases_then_strips_trailing_dots(spark, raw_names):
    assert evaluate_expression(spark, names.normalize_name, raw_names) == [
        name.strip().lower().rstrip(".") for name in raw_names
    ]


def test_normalize_name_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert_expression_results(
            spark, names.normalize_name, {"BÜCHER.INVALID": "bücher.invalid"}
        )
    finally:
        locale_class.setDefault(original_locale)


def test_normalized_names_compare_by_code_point(spark):
    targets_df = create_df(
        spark,
        "targets",
        [("É.test",), ("E\N{COMBINING ACUTE ACCENT}.test",), ("é.test",)],
    )
    assert targets_df.select(names.normalize_name("domain")).distinct().count() == 2


def test_provider_is_last_two_labels(spark):
    cases = {
        "NS1.Host.Example.": "host.example",
        "host.example": "host.example",
        "one.": "one",
        "a..b": ".b",
        ".": "",
    }
    assert_expression_results(spark, names.provider_of, cases)


def test_enclosing_names(spark):
    assert_expression_results(
        spark,
        names.enclosing_names,
        {"a.b.c": ("c", "b.c", "a.b.c"), ".c": ("c", ".c"), "": ("",)},
    )


def test_url_host(spark):
    cases = {
        "HTTPS://user@WWW.Example.test.:8443/a?b#c": "www.example.test",
        "http://a.test?next=http://b.test": "a.test",
        "http://a.test:80:80/": None,
        "http://bücher.test": None,
        "a.test/path": None,
        "file:///etc": None,
    }
    assert_expression_results(spark, names.url_host, cases)


def test_replies_map_to_five_statuses(spark):
    cases = {
        ("NOERROR", ("192.0.2.1", None, "192.0.2.1")): (
            "ok",
            (("192.0.2.1", 60), ("192.0.2.1", 60)),
        ),
        ("NOERROR", ("",)): ("ok", (("", 60),)),
        ("NOERROR", (None,)): ("noanswer", ()),
        ("NOERROR", None): ("noanswer", ()),
        ("NXDOMAIN", ("ignored",)): ("nxdomain", ()),
        ("TIMEOUT", ()): ("timeout", ()),
        ("noerror", ("ignored",)): ("error", ()),
        (None, ()): ("error", ()),
    }

    def parse_reply(reply):
        status = statuses.reply_status(reply["rcode"], reply["answers"])
        return struct(status, statuses.reply_records(status, reply["answers"], lit(60)))

    assert_expression_results(
        spark, parse_reply, cases, "struct<rcode: string, answers: array<string>>"
    )


def test_mx_values(spark):
    malformed = [
        "junk",
        "10",
        "10 ",
        "10  a.test",
        "123456 a.test",
        "-1 a.test",
        "١ a.test",
        "10 a b",
    ]
    cases = {
        "10 Mail.Example.org.": (10, "mail.example.org"),
        "0 .": (0, ""),
    } | dict.fromkeys(malformed, (None, None))
    assert_expression_results(
        spark,
        lambda value: struct(rdata.mx_priority(value), rdata.mx_host(value)),
        cases,
    )


def encode_txt(content: str, chunk_size: int) -> str:
    escaped = [
        (
            f"\\{chr(octet)}"
            if chr(octet) in '"\\'
            else chr(octet) if 32 <= octet < 127 else f"\\{octet:03}"
        )
        for octet in content.encode()
    ]
    starts = range(0, len(escaped) or 1, chunk_size)
    return " ".join(
        '"' + "".join(escaped[start : start + chunk_size]) + '"' for start in starts
    )


@few_examples
@given(st.lists(st.text('a1 "\\\n\0é例😀'), min_size=40), st.integers(1, 5))
def test_txt_content_unquotes_and_unescapes(spark, contents, chunk_size):
    assert (
        evaluate_expression(
            spark,
            rdata.txt_content,
            [encode_txt(content, chunk_size) for content in contents],
        )
        == contents
    )


def test_txt_content_does_not_truncate_long_values(spark):
    content = 'ü"x' * 100_000
    assert evaluate_expression(
        spark, rdata.txt_content, [encode_txt(content, 3), encode_txt(content, 10**6)]
    ) == [content, content]


def test_txt_content_is_null_for_malformed_values(spark):
    malformed = [
        "",
        "bare",
        '"open',
        '"a""b"',
        '"a"  "b"',
        '"a" ',
        '"a"\n',
        r'"a\"',
        r'"\255"',
        r'"\237\160\128"',
    ]
    assert_expression_results(
        spark, rdata.txt_content, dict.fromkeys(malformed) | {r'"\256\12\x"': "25612x"}
    )


def test_txt_kind(spark):
    cases = {
        "V=SPF1 -all": "spf",
        "v=spf1": "spf",
        "v=spf10": "other",
        "v=dkim1; p=": "dkim",
        "": "other",
        None: None,
    }
    assert_expression_results(
        spark, rdata.txt_kind, cases | {"v=D\N{KELVIN SIGN}IM1": "other"}
    )


def test_spf_term_parts(spark):
    cases = {
        "~ip4:192.0.2.0/24": ("~", "ip4", "192.0.2.0/24"),
        "a/24": ("+", "a", "/24"),
        "-all": ("-", "all", None),
        "exp=": ("+", "exp", ""),
        "--x::y": ("-", "-x", ":y"),
    }
    extractors = (mail.spf_qualifier, mail.spf_mechanism, mail.spf_argument)
    assert_expression_results(
        spark, lambda term: struct(*(extract(term) for extract in extractors)), cases
    )


def test_spf_default_uses_first_all_mechanism(spark):
    cases = {
        '"v=spf1 ~ALL -all"': "softfail",
        '"v=spf1 a" "ll"': "pass",
        '"v=spf1 mx"': "unstated",
    }
    assert_expression_results(spark, mail.spf_default, cases)


def test_dkim_tag(spark):
    cases = {
        '"v=DKIM1; k=rsa; " "p=Ab" "C==; p=no"': "AbC==",
        '"v=DKIM1; p="': "",
        '"v=DKIM1; P=x"': None,
    }
    assert_expression_results(spark, lambda value: mail.dkim_tag(value, "p"), cases)


def test_floor_time_uses_utc_regardless_of_session_time_zone(strained_spark):
    before_1970 = -60 * 24 * 365 * 60
    cases = {
        at_minute(59.9): at_minute(0),
        at_minute(60): at_minute(60),
        at_minute(before_1970 + 1): at_minute(before_1970),
    }
    assert_expression_results(
        strained_spark,
        lambda timestamp: times.floor_time(timestamp, times.HOUR),
        cases,
        "timestamp",
    )


def test_each_number_maps_to_unique_bit(spark):
    numbers = [-(2**63), *range(-130, 130), 2**63 - 1]
    bit_positions = evaluate_expression(
        spark,
        lambda n: struct(bitmaps.block_index(n), bitmaps.bit_mask(n)),
        numbers,
        "bigint",
    )
    assert len(set(bit_positions)) == len(numbers)
    assert {(mask % 2**64).bit_count() for _, mask in bit_positions} == {1}
