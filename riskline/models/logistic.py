"""Ridge logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from riskline.sources.scratch import Scratch


def with_predicted_probability(
    train_df: DataFrame,
    df: DataFrame,
    output_col: str,
    estimator: LogisticRegression,
    scratch: Scratch,
) -> DataFrame:
    """Fit on materialized `train_df` (`features`, 0/1 `label`) and add P(label = 1) to `df` as `output_col`.

    If either class is missing from the training data, every row gets the Laplace-smoothed positive rate.
    """
    total_count, positive_count = train_df.agg(
        count("*"), expr("count_if(label = 1)")
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(output_col, lit((positive_count + 1) / (total_count + 2)))
    # A newly fitted model references the session through its training summary, and the session can't be serialized
    # to executors once it has used an `Observation`. Saving and reloading keeps only the coefficients.
    model_uri = scratch.new_folder().uri
    estimator.fit(train_df).save(model_uri)
    predictions_df = LogisticRegressionModel.load(model_uri).transform(df)
    return predictions_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
