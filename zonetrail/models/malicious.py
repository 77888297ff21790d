"""Score every domain's risk with a model trained on analyst-labelled domains."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from zonetrail.models.behaviour import build_behaviour_features, feature_names
from zonetrail.models.scoring import ScoringResult, evaluate, fit_logistic_scorer
from zonetrail.schemas import History
from zonetrail.sources.scratch import materialize


def classify_domains(
    history: History, labels: DataFrame, test_from: datetime
) -> ScoringResult:
    """Return ``name, split, label, score`` for every domain, where the score is its probability of being malicious.

    A domain is malicious if any of its labels is. Domains with any label at or after ``test_from`` are held
    out as ``test``; the other labelled domains are ``train``, and only those are used to fit the model.
    """
    domain_labels = labels.groupBy("domain_id").agg(
        when(F.max("labelled_at") >= lit(test_from), "test")
        .otherwise("train")
        .alias("split"),
        bool_or(col("malicious") == 1).cast("int").alias("label"),
    )
    features_df = build_behaviour_features(
        history.domains, history.log, history.records
    )
    domains = materialize(
        features_df.join(domain_labels, "domain_id", "left").fillna(
            {"split": "unlabelled"}
        ),
        "profiles",
    )
    score = fit_logistic_scorer(
        domains.filter(col("split") == "train"), feature_names(features_df), "label"
    )
    scores = domains.select("name", "split", "label", score.alias("score"))
    return evaluate(
        scores, when(col("split") == "test", col("label")), "malicious domains"
    )
