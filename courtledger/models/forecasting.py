"""Train a model on earlier seasons, save it, and load it to predict later seasons."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.scratch import Workspace

LAST_TRAINING_SEASON = 2018


@dataclass(frozen=True)
class Forecaster:
    """Predicts the ``label`` column from the numeric, non-null feature columns in ``inputs``.

    ``estimate`` derives the prediction from the fitted model's output, and the result is stored in
    the ``output`` column. ``untrained`` is the fallback prediction when there is no training data.
    """

    inputs: Sequence[str]
    label: str
    estimator: Callable[[], Estimator]
    estimate: Callable[[], Column]
    output: str
    untrained: float | None = None

    def train(self, examples: DataFrame, model_folder: str) -> bool:
        """Fit on labelled examples and save to a new folder. Return False if there are none."""
        assembler = VectorAssembler(inputCols=list(self.inputs), outputCol="features")
        pipeline = Pipeline(
            stages=[assembler, self.estimator().setLabelCol(self.label)]
        )
        with Workspace(examples.sparkSession, "training") as workspace:
            # Materialize the examples so each training pass does not recompute the upstream joins.
            labelled = workspace.save(examples.filter(f"{self.label} IS NOT NULL"))
            if labelled.isEmpty():
                return False
            pipeline.fit(labelled).save(model_folder)
        return True

    def predict(self, examples: DataFrame, model_folder: str) -> DataFrame:
        """Add the saved model's prediction to each example."""
        scored = PipelineModel.load(model_folder).transform(examples)
        return scored.select(*examples.columns, self.estimate().alias(self.output))

    def forecast(
        self,
        examples: DataFrame,
        model_folder: str,
        last_season: int = LAST_TRAINING_SEASON,
    ) -> DataFrame:
        """Train on seasons up to and including ``last_season`` and predict all later ones."""
        holdout = examples.filter(f"season > {last_season:d}")
        if self.train(examples.filter(f"season <= {last_season:d}"), model_folder):
            return self.predict(holdout, model_folder)
        return holdout.withColumn(self.output, F.lit(self.untrained).cast("double"))
