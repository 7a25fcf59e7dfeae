"""A low-cost surrogate for the correctness judge: logistic regression on fact coverage and token features."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import verdicts
from scoreloom.operators.scorers import facts, judges

JUDGE = "correctness"

_NUM_HASH_FEATURES = 4096

_log = logging.getLogger(__name__)


def build_labelled_terms(answers: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each answer's feature terms (`signs`) and `label`: 1 if the judge model failed it, 0 if passed, else null."""
    judged = judges.with_judgements(
        with_feature_terms(answers), replies.filter(F.col("judge") == JUDGE)
    )
    failed = ~verdicts.passed(
        F.expr(f"IF({JUDGE}.origin = 'model', {JUDGE}.value, NULL)")
    )
    return judged.select(
        "trace_id", "request_time", "signs", failed.cast("int").alias("label")
    )


def with_feature_terms(answers: DataFrame) -> DataFrame:
    """Add `signs`, the model's only input, to answers with expectations: fact coverage terms and distinct tokens."""
    feature_terms = F.expr(
        rf"""concat(
            array(
                concat('covered:', floor(ratio * 4)),
                concat('missed:', least(size(missed), 3), ':', coalesce(spec.tool_match_mode, 'all') = 'all'),
                concat('missed figure:', exists(missed, fact -> fact RLIKE '^[0-9]')),
                concat('rule:', fact_rule, ':', fact_verdict)
            ),
            array_distinct(regexp_extract_all(lower(scored_text), r'\p{{L}}+|[^\p{{L}}\d\s]', 0)))"""
    )
    return facts.with_verdict(answers).withColumn("signs", feature_terms)


def train(labelled: DataFrame, max_iterations: int = 100) -> LogisticRegressionModel:
    """Fit the model on the rows that have a label.

    One blank answer per class is added as a prior, so that training succeeds on a history without failures.
    """
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        "array('') AS signs", "int(id) AS label"
    )
    training_df = (
        labelled.filter("label IS NOT NULL").select("signs", "label").unionByName(prior)
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4)
    model = estimator.fit(_hash_features(training_df))
    if model.summary.totalIterations >= max_iterations:
        _log.warning(
            "The surrogate was still improving after %d iterations.", max_iterations
        )
    return model


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add `p_fail`, the probability that the judge would fail the answer, to rows with `signs`."""
    predictions = model.transform(_hash_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("p_fail")
    )


def load(path: str) -> LogisticRegressionModel:
    """Load a model persisted with its `save` method."""
    return LogisticRegressionModel.load(path)


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="signs", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(df)
