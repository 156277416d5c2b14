"""A classifier that learns which contacts get tagged for an invalid email.

Features are computed from the email text with built-in expressions (never
from the tags, which hold the label), assembled into a vector and fitted
with Spark ML's logistic regression, so training and scoring are
distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL_FEATURES = [
    "no_email",
    "no_at",
    "many_at",
    "spelled_at",
    "no_dot_after_at",
    "has_space",
    "non_ascii",
    "upper_case",
    "length",
]


def _email_features(email: Column) -> dict[str, Column]:
    text = F.coalesce(email, F.lit(""))
    domain = F.substring_index(text, "@", -1)
    return {
        "no_email": (F.length(text) == 0).cast("double"),
        "no_at": (F.instr(text, "@") == 0).cast("double"),
        "many_at": ((F.length(text) - F.length(F.regexp_replace(text, "@", ""))) > 1).cast("double"),
        "spelled_at": F.lower(text).contains(" at ").cast("double"),
        "no_dot_after_at": ((F.instr(text, "@") > 0) & (F.instr(domain, ".") == 0)).cast("double"),
        "has_space": text.rlike(r"\s").cast("double"),
        "non_ascii": text.rlike(r"[^\x00-\x7F]").cast("double"),
        "upper_case": text.rlike(r"\p{Lu}").cast("double"),
        "length": (F.length(text) / 40.0).cast("double"),
    }


def with_email_features(rows: DataFrame, email: str = "user_email") -> DataFrame:
    return rows.withColumns(_email_features(F.col(email)))


def fit_email_model(training: DataFrame, label: str = "label") -> PipelineModel:
    """Fit logistic regression on the email features of labelled rows."""
    assembler = VectorAssembler(inputCols=EMAIL_FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=1e-4)
    return Pipeline(stages=[assembler, model]).fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` = predicted probability of the tag."""
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
