"""Shared feature engineering, training and scoring helpers."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from doorward.plans.joins import lookup_join
from doorward.sources.literals import create_literal_df


def with_daily_history(
    df: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add, for each condition, the count of matching `events` with the same key on earlier `day`s.

    The rows of `df` must be drawn from `events`. Events are pre-aggregated by day, so even a hot key contributes
    only one row per day to the window. Keys containing a null get zero counts.
    """
    count_aggs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    daily_counts = events.groupBy(*key_cols, "day").agg(*count_aggs)
    prior_days_window = (
        Window.partitionBy(*key_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_counts.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in conditions}
    )
    return lookup_join(df, history, [*key_cols, "day"]).fillna(
        0, subset=list(conditions)
    )


def fit_risk_model(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean `label_col` from the numeric `feature_cols`.

    One all-zero example per class is added as a weak prior, so the model still gives conservative
    probabilities when the training data is empty or has only one class.
    """
    columns = [*feature_cols, label_col]
    prior = create_literal_df(
        examples.sparkSession,
        [[0.0] * len(feature_cols) + [label] for label in (0.0, 1.0)],
        ", ".join(f"{column} double" for column in columns),
    )
    training_df = examples.select(
        *(col(column).cast("double") for column in columns)
    ).unionByName(prior)
    regression = LogisticRegression(
        labelCol=label_col, regParam=1e-3, maxIter=50, tol=1e-4
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            regression,
        ]
    ).fit(training_df)


def with_risk_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the positive-class probability, using column arithmetic to avoid building a vector per row."""
    assembler, regression = model.stages
    terms = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    margin = sum(
        (col(feature) * weight for feature, weight in terms), lit(regression.intercept)
    )
    return df.withColumn("risk", 1 / (1 + exp(-margin)))
