"""Train and save a binary classifier on a subset of members, then score all members."""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, right, when

from rosterline.codes import MEMBER
from rosterline.operators.reshape import constant_rows, union_all
from rosterline.sources.files import Location
from rosterline.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Labelled members whose ID ends in one of these suffixes form the holdout set.
HOLDOUT_SUFFIXES = ("0", "5")

HASHED_FEATURES = 2048

# Round scores because nondeterministic task order adds floating-point noise to the fit.
SCORE_DECIMALS = 6


class ModelMetrics(NamedTuple):
    """Holdout evaluation metrics. A metric is None if there is too little data to compute it."""

    members: int
    mean_label: float | None
    mean_score: float | None
    area_under_roc: float | None


def with_split(examples: DataFrame) -> DataFrame:
    """Add a ``split`` column assigning each member to 'train', 'test' or 'unlabelled'."""
    is_holdout = right(MEMBER, lit(1)).isin(*HOLDOUT_SUFFIXES)
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return examples.withColumn("split", split)


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split.

    All columns except member, label and split are features; strings and booleans are categorical.
    One featureless example per class is added so that fitting succeeds even if a class is missing.
    """
    feature_cols = [
        name for name in examples.columns if name not in (MEMBER, "label", "split")
    ]
    dummy_rows = constant_rows(examples.sparkSession, [{"label": 0}, {"label": 1}])
    stages = [
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(regParam=0.01, tol=1e-5, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(
        union_all([examples.filter("split = 'train'"), dummy_rows])
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each member's split, label and positive-class probability."""
    probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    return model.transform(examples).select(
        MEMBER, "split", "label", probability.alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> ModelMetrics:
    """Compute evaluation metrics on the holdout set."""
    holdout = scores.filter("split = 'test'")
    member_count, mean_label, mean_score = holdout.agg(
        count("*"), avg("label"), avg("score")
    ).first()
    has_both_labels = member_count and 0 < mean_label < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout) if has_both_labels else None
    return ModelMetrics(member_count, mean_label, mean_score, auc)


def train_and_score(examples: DataFrame, path: str) -> DataFrame:
    """Fit a model, save it and its holdout metrics under ``path``, and score with the saved copy."""
    examples = materialize(with_split(examples))
    fit(examples).save(f"{path}/model")
    scores = score(PipelineModel.load(f"{path}/model"), examples)

    metrics = evaluate_holdout(scores)
    Location(examples.sparkSession, f"{path}/quality.json").write_json(
        metrics._asdict()
    )
    logger.info("Stored a model in %s with %s", path, metrics)
    return scores
