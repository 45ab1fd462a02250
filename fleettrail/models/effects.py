"""An additive regression model that uses aggregations for fitting and joins for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from fleettrail.runtime.scratch import materialize


@dataclass(frozen=True)
class EffectsModel:
    """Predicts the global mean plus one effect per level, where a level is a set of feature columns.

    Each level is fitted to the residuals of the previous levels. An effect is its group's mean
    residual, shrunk toward zero by ``prior_rows`` pseudo-observations, so small groups contribute
    little and unseen groups contribute nothing. The model is saved as a folder with one table per level.
    """

    spark: SparkSession
    path: str
    levels: Sequence[Sequence[str]]
    prior_rows: float

    def fit(self, train_df: DataFrame, target_col: str) -> None:
        """Fit and save a model of ``target_col``, scanning the input once to aggregate by features."""
        feature_cols = sorted({name for level in self.levels for name in level})
        group_totals = materialize(
            train_df.groupBy(*feature_cols).agg(
                F.sum(target_col).alias("total"), count("*").alias("rows")
            )
        )
        global_mean = zeroifnull(F.sum("total") / F.sum("rows")).alias("effect")
        group_totals.agg(global_mean).write.parquet(self._table(()))
        residual_sum = F.sum(col("total") - col("rows") * col("prediction"))
        effect = (residual_sum / (F.sum("rows") + self.prior_rows)).alias("effect")
        fitted = group_totals.withColumn("prediction", lit(self.mean()))
        for level in self.levels:
            fitted.groupBy(*level).agg(effect).write.parquet(self._table(level))
            fitted = self._add_effect(fitted, level)

    def mean(self) -> float:
        """Return the mean of the training target, or 0 if the training set was empty."""
        return (
            self.spark.read.schema("effect double").parquet(self._table(())).first()[0]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the saved model."""
        scored = df.withColumn("prediction", lit(self.mean()))
        for level in self.levels:
            scored = self._add_effect(scored, level)
        return scored

    def _add_effect(self, df: DataFrame, level: Sequence[str]) -> DataFrame:
        schema = df.select(*level).schema.add("effect", "double")
        effects = self.spark.read.schema(schema).parquet(self._table(level))
        return (
            df.join(effects, list(level), "left")
            .withColumn("prediction", col("prediction") + zeroifnull("effect"))
            .drop("effect")
        )

    def _table(self, level: Sequence[str]) -> str:
        return f"{self.path}/{'-'.join(level) or 'overall'}"
