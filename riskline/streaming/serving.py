"""Fraud model serving with scheduled retraining, model versioning and streaming inference."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import start_of_day
from riskline.models import fraud
from riskline.operators.skew import prefilter_by_keys
from riskline.operators.verdicts import verdicts
from riskline.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from riskline.sources.files import Folder
from riskline.sources.ledger import Ledger
from riskline.sources.scratch import Scratch
from riskline.sources.tables import TableLayout, Table
from riskline.streaming.batches import Trigger, cached, for_each_batch

_TRAINING_STATS_SCHEMA = schema(training_payments=LONG, training_frauds=LONG)
PREDICTIONS_LAYOUT = TableLayout(
    schema(
        transaction_id=TEXT,
        event_time=TIMESTAMP,
        model_date=DATE,
        training_payments=LONG,
        training_frauds=LONG,
        fraud_probability=DOUBLE,
    ),
    cluster_by=("event_time",),
)


class ModelService:
    """Consumes scored payments in event-time order and appends their fraud probabilities to `predictions`.

    When event time reaches the start of a date in `schedule`, a model is trained on earlier payments with the
    labels known at that point, and saved to `<models_path>/model_date=<date>`. Each payment is scored once, using
    its first row and the latest model version as of its event time. Payments that predate the first version are
    stored but not scored. A version whose training data lacks either class has no model and predicts null.
    `load_labels` reloads the label table for each training run.
    """

    def __init__(
        self,
        load_labels: Callable[[], DataFrame],
        schedule: Sequence[date],
        models_path: str,
        predictions: Table,
        checkpoint: str,
    ):
        self.labels = load_labels
        self.schedule = sorted(schedule)
        self.models = Folder(predictions.spark, models_path)
        self.predictions = predictions
        self.checkpoint = checkpoint
        self._seen = Ledger(
            predictions.spark, f"{checkpoint}/payments", fraud.FEATURED_PAYMENT
        )

    def start(self, scored_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint."""
        return for_each_batch(scored_df, self.process, self.checkpoint, trigger)

    def process(self, scored_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay reuses saved model versions and appends only missing predictions."""
        seen_df = prefilter_by_keys(
            self._seen.read(before=batch_id), scored_df.select("transaction_id")
        )
        new_df = self._seen.add(
            fraud.featured_payments(scored_df).join(
                seen_df, "transaction_id", "left_anti"
            ),
            batch_id,
        )
        model_date_cases = [
            when(col("event_time") >= start_of_day(day), day)
            for day in reversed(self.schedule)
        ]
        new_df = new_df.withColumn("model_date", coalesce(*model_date_cases))
        required_dates = new_df.agg(collect_set("model_date")).first()[0]
        if not required_dates:
            return
        for day in self.schedule:
            if (
                day <= max(required_dates)
                and not (self._version(day) / "training/_SUCCESS").exists()
            ):
                self._train(day)
        prediction_dfs = [
            self._predict(new_df.filter(col("model_date") == day), day)
            for day in required_dates
        ]
        with cached(reduce(DataFrame.union, prediction_dfs)) as output_df:
            self.predictions.append_missing(output_df, ["transaction_id"])

    def _version(self, model_date: date) -> Folder:
        return self.models / f"model_date={model_date}"

    def _train(self, model_date: date) -> None:
        """Train and save a model version. The training stats are written last and mark the version as complete."""
        labels_df = verdicts(
            self.labels().filter(col("labeled_at") < start_of_day(model_date))
        )
        labeled_payments_df = (
            self._seen.read()
            .filter(col("event_time") < start_of_day(model_date))
            .join(labels_df, "transaction_id")
        )
        with Scratch(self.predictions.spark) as scratch:
            training_df = scratch.store(
                labeled_payments_df.sortWithinPartitions("transaction_id")
            )
            stats_df = training_df.selectExpr(
                "count(1) AS training_payments", "count_if(is_fraud) AS training_frauds"
            )
            payment_count, fraud_count = stats_df.first()
            if 0 < fraud_count < payment_count:
                model = fraud.learner().fit(
                    fraud.hashed(
                        training_df.selectExpr("*", "double(is_fraud) AS label")
                    )
                )
                model.write().overwrite().save(f"{self._version(model_date).uri}/model")
            (self._version(model_date) / "training").write(stats_df, "overwrite")

    def _predict(self, payments_df: DataFrame, model_date: date) -> DataFrame:
        stats = (
            (self._version(model_date) / "training")
            .read(_TRAINING_STATS_SCHEMA)
            .first()
        )
        probability = lit(None).cast("double")
        if 0 < stats.training_frauds < stats.training_payments:
            payments_df = LogisticRegressionModel.load(
                f"{self._version(model_date).uri}/model"
            ).transform(fraud.hashed(payments_df))
            probability = vector_to_array(col("probability"))[1]
        stats_columns = {
            name: lit(count).cast("long") for name, count in stats.asDict().items()
        }
        return payments_df.withColumns(
            stats_columns | {"fraud_probability": probability}
        ).select(*PREDICTIONS_LAYOUT.schema.names)
