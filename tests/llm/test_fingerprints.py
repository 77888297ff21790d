import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm import fingerprints
from zonetrail.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)

TEXTS = [random_text(300, seed) for seed in range(60)]
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
TERMS_IN_IDF_BAND = sorted(
    term for term, n in DOCUMENT_FREQUENCIES.items() if 3 <= n <= 12
)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        create_documents_df(spark, make_document_rows(TEXTS)),
        (math.log(60 / 12.5), math.log(60 / 2.5)),
    )


def compute_similarities(spark, lexicon, pairs):
    df = create_df(
        spark,
        "n int, text string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    df = with_fingerprint(with_fingerprint(df, lexicon), lexicon, "other", "other")
    return [
        similarity
        for _, similarity in sorted(
            collect_rows(
                df.select("n", fingerprint_similarity(col("fingerprint"), col("other")))
            )
        )
    ]


def test_lexicon_matches_terms_in_idf_band(spark, lexicon):
    expected = create_df(
        spark, "term string", [(term,) for term in TERMS_IN_IDF_BAND]
    ).select(xxhash64("term"))
    assert_rows(lexicon.terms, collect_rows(expected))
    assert lexicon.size == len(TERMS_IN_IDF_BAND)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    present_terms = [term for term in TEXTS[0].split() if term in TERMS_IN_IDF_BAND]
    absent_term = next(term for term in TERMS_IN_IDF_BAND if term not in present_terms)
    variants = [
        ", ".join(reversed(present_terms * 2)).upper() + " typo",
        f"{TEXTS[0]} {'filler ' * 50_000}{absent_term}",
    ]
    same_terms_score, extra_term_score = compute_similarities(
        spark, lexicon, [(TEXTS[0], variant) for variant in variants]
    )
    assert same_terms_score == 1 and 0.3 < extra_term_score < 1


def test_similarity_separates_near_duplicates_from_unrelated_texts(spark, lexicon):
    pairs = [(text, replace_random_words(text, 6, 0)) for text in TEXTS] + list(
        zip(TEXTS, TEXTS[1:])
    )
    similarities = compute_similarities(spark, lexicon, pairs)
    assert min(similarities[:60]) > 0.2 > max(similarities[60:])


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    assert compute_similarities(
        spark, lexicon, [("?!", "?!"), (None, ""), ("zzz", "yyy"), ("", TEXTS[0])]
    ) == [1, 1, 0, 0]


def test_large_lexicon_fallback_produces_same_fingerprints(
    spark, lexicon, monkeypatch, capsys
):
    docs = create_documents_df(spark, make_edge_case_rows())
    lookup_result = with_fingerprint(docs, lexicon)
    lookup_result.explain()
    assert not re.search("Python|Arrow|Join| AS table#", capsys.readouterr().out)
    assert_rows(lookup_result.drop("fingerprint"), collect_rows(docs))
    monkeypatch.setattr(fingerprints, "MAX_SHARED_TERMS", 0)
    assert_rows(with_fingerprint(docs, lexicon), collect_rows(lookup_result))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_lexicon_built_from_input_corpus_produces_valid_fingerprints(spark, rows):
    docs = create_documents_df(spark, rows)
    result = collect_rows(
        with_fingerprint(docs, build_lexicon(docs), name="key"), "key"
    )
    assert len(result) == len(rows) and all(
        re.fullmatch("[0-9a-f]+(-[0-9a-f]*){24}", key) for key, in result
    )
