"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm import jobs
from zonetrail.llm.secret_scan import (
    find_secrets,
    build_training_samples,
    train_randomness_model,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *" \n😀é\"':==",
    "Token",
    "API_KEY",
    "passwd",
    "ſecret",
    "AKIA",
    "ABCDEF12",
    "0123456789ab",
    "abc",
    "x.y",
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        build_training_samples(
            create_documents_df(
                spark, make_document_rows([random_text(300, n) for n in range(150)])
            )
        )
    )


def test_rule_spans_match_reference_regex_scan(spark):
    rng = random.Random(0)
    rows = (
        make_document_rows(["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)])
        + make_edge_case_rows()
    )
    rows += [
        (500, "token:token:abcdefg", None),
        (501, "😀 secret = 'abcdef' " * 20_000, None),
    ]
    untrained_model = train_randomness_model(
        create_df(spark, "text string, random boolean", [(None, True), ("abc", None)])
    )
    assert_rows(
        find_secrets(create_documents_df(spark, rows), untrained_model),
        [(row[0], tuple(find_expected_spans(row[1]))) for row in rows],
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.digits + extra_chars
        for extra_chars in (
            string.ascii_letters + "+/",
            string.ascii_lowercase,
            "ABCDEF",
        )
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    styles = [
        "_".join,
        "-".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    identifiers = [
        style(random_words(5, seed)) for style in styles for seed in range(1000, 1060)
    ]
    identifiers += [
        "4000123412341234",
        "getUserAccountBalanceById",
        "internationalization",
        "src/main/resources/config",
    ]
    spans_by_doc = dict(
        collect_rows(
            find_secrets(
                create_documents_df(
                    spark, make_document_rows([f"é {t} ." for t in keys + identifiers])
                ),
                model,
            )
        )
    )
    assert (
        sum(spans_by_doc[i] == (("random", 2, 34),) for i in range(300)) >= 0.97 * 300
    )
    assert [
        identifier for i, identifier in enumerate(identifiers, 300) if spans_by_doc[i]
    ] == []


def test_scan_plan_has_no_python_udfs_or_shuffle(spark, model, capsys):
    find_secrets(
        create_df(spark, "doc_id long, text string", [(1, "a")]), model
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert find_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).isEmpty()


def test_job_reports_rule_spans_without_flagging_clean_documents(spark, samples):
    texts = dict(
        collect_rows(
            pq.read_table(samples / "sf0.01/documents.parquet"), "doc_id", "text"
        )
    )
    results = jobs.secret_scan(spark, str(samples / "sf0.01")).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        spans = find_expected_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
