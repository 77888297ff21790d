import itertools
import math
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm import jobs
from zonetrail.llm.quality import (
    FactorizationMachine,
    drop_low_quality,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.normal(size=30), rng.normal(size=(30, 4)), ())
    indices = rng.permutation(30)[:12]
    values = rng.random(12) / 3
    pairs = itertools.combinations(zip(indices, values), 2)
    margin = model.weights[indices] @ values
    margin += sum(
        model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
    )
    assert model.chances(indices, values, [0])[0] == pytest.approx(
        1 / (1 + math.exp(-margin))
    )


def test_feature_interactions_learn_xor(spark):
    rng = random.Random(0)
    choices = [(rng.randrange(2), rng.randrange(2)) for _ in range(400)]
    texts = [
        f"{['sun', 'fog'][a]} {['day', 'eve'][b]} n{i:03}"
        for i, (a, b) in enumerate(choices)
    ]
    docs = create_documents_df(spark, make_document_rows(texts))
    model = train_quality_model(
        docs,
        create_df(
            spark, LABELS_SCHEMA, [(i, a ^ b) for i, (a, b) in enumerate(choices[:300])]
        ),
    )
    scores = dict(collect_rows(score_quality(docs, model)))
    assert all(
        (scores[i] > 0.5) == (a != b) for i, (a, b) in enumerate(choices[300:], 300)
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_every_row_and_filters_by_threshold(spark, rows):
    docs = create_documents_df(spark, rows)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (3, 0), (6, 1), (7, 0), (7, 1), (2, None), (None, 1), (99, 0)],
    )
    model = train_quality_model(docs, labels, ["n_chars"], steps=20)
    scores = collect_rows(score_quality(docs, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores).get(3) == dict(scores).get(4)
    filtered_df = drop_low_quality(docs, model, 0.5)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.5],
    )


def test_model_trained_without_labels_returns_neutral_scores(spark):
    docs = create_documents_df(spark, make_document_rows(["some text", None]))
    assert_rows(
        score_quality(
            docs, train_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
        ),
        [(0, 0.5), (1, 0.5)],
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, samples, tmp_path
):
    labels = dict(
        collect_rows(
            pq.read_table(samples / "sf0.01/labels.parquet"), "doc_id", "quality"
        )
    )
    scored = collect_rows(jobs.quality_scores(spark, str(samples / "sf0.01")))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_predictions)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(samples / "sf0.01/documents.parquet", tmp_path)
    assert sorted(collect_rows(jobs.quality_scores(spark, str(tmp_path)))) == sorted(
        scored
    )
