"""Shared classifier utilities: feature preprocessing (saved with the model) and scoring."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.groups import keep_first
from loanbook.operators.reshape import explode_to_rows
from loanbook.sources.files import passing_folder, require_safe_to_overwrite
from loanbook.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

VALUES_PER_TASK = 1 << 24
"""Target number of feature values (rows x features) per task during training."""


def clip_sql(sql: str, lower_bound: float, upper_bound: float) -> str:
    """Return SQL that clips an expression so outliers cannot distort a fit. Preserves nulls."""
    return f"if(({sql}) IS NULL, NULL, least(greatest({sql}, {lower_bound}), {upper_bound}))"


@dataclass(frozen=True)
class FeatureSpec:
    """Numeric and categorical feature definitions for a classifier.

    `numbers` maps numeric feature names to SQL expressions, which must be finite or null.

    `labels` maps each categorical column to its number of hash slots. Values are trimmed and
    lowercased before hashing. Feature hashing gives every category a feature and keeps the model
    size fixed regardless of cardinality.
    """

    numbers: dict[str, str]
    labels: dict[str, int]

    def fit(
        self,
        examples: DataFrame,
        outcome: Column,
        fit_model: Callable[[DataFrame], Model],
        spread_by: Sequence[str] = (),
    ) -> PipelineModel:
        """Fit a pipeline that can score any row, including rows with missing values.

        `fit_model` receives the examples with a `features` vector and `outcome` as the `label`.
        With no examples, the pipeline always predicts 0.5 and `is_trained` returns False.

        Estimators cache their partitions and scan each in full on every iteration, so large
        training sets are repartitioned across more tasks. `spread_by` lists the partition keys,
        which should distinguish the rows, and defaults to all columns.
        """
        training = examples.withColumn("label", outcome.cast("double"))
        mean_exprs = (f"avg({sql})" for sql in self.numbers.values())
        row_count, *means = training.selectExpr("count(*)", *mean_exprs).first()
        preprocessor = self._preparation(means)
        if row_count:
            feature_count = len(self.numbers) + sum(self.labels.values())
            tasks = math.ceil(row_count * feature_count / VALUES_PER_TASK)
            with _dealt(
                training, tasks, spread_by or examples.columns
            ) as repartitioned:
                return PipelineModel(
                    [
                        *preprocessor.stages,
                        fit_model(preprocessor.transform(repartitioned)),
                    ]
                )
        log.warning("no known outcome to learn from; every score will be 0.5")
        fallback_stages = [
            SQLTransformer(
                statement="SELECT *, 0.5D AS odds_against, 0.5D AS odds FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=["odds_against", "odds"], outputCol="probability"
            ),
        ]
        return PipelineModel([*preprocessor.stages, *fallback_stages])

    def slot_labels(self, rows: DataFrame) -> DataFrame:
        """Return each hash `slot` used by `rows`, with its most frequent category as `label`."""
        slot_label_pairs = (
            {
                "slot": F.expr(self._slot(name)),
                "label": F.expr(_category_token_sql(name)),
            }
            for name in self.labels
        )
        counts = (
            rows.select(explode_to_rows(slot_label_pairs))
            .groupBy("slot", "label")
            .count()
        )
        return keep_first(counts, ["slot"], [F.desc("count"), "label"]).drop("count")

    def _slot(self, name: str) -> str:
        return f"concat('{name}#', pmod(xxhash64({_category_token_sql(name)}), {self.labels[name]}))"

    def _preparation(self, means: list[float | None]) -> PipelineModel:
        """Build the stages that produce `features`, imputing numeric nulls with training means."""
        imputed_sql = ", ".join(
            f"coalesce(double({sql}), double('{mean or 0}')) AS feature_{name}"
            for (name, sql), mean in zip(self.numbers.items(), means)
        )
        slots_sql = ", ".join(map(self._slot, self.labels))
        vocabulary = [
            f"{name}#{i}"
            for name, slot_count in self.labels.items()
            for i in range(slot_count)
        ]
        statement = (
            f"SELECT *, {imputed_sql}, array({slots_sql}) AS slots FROM __THIS__"
        )
        input_columns = [*(f"feature_{name}" for name in self.numbers), "one_hot"]
        return PipelineModel(
            [
                SQLTransformer(statement=statement),
                CountVectorizerModel.from_vocabulary(vocabulary, "slots", "one_hot"),
                VectorAssembler(inputCols=input_columns, outputCol="features"),
            ]
        )


@contextmanager
def _dealt(rows: DataFrame, tasks: int, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield `rows` repartitioned into at least `tasks` partitions, or unchanged if `tasks` is 1.

    The repartitioned data is cached so that all training passes share one shuffle.
    """
    if tasks == 1:
        yield rows
        return
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = rows.repartition(max(tasks, default_parallelism), *keys).persist()
    try:
        yield repartitioned
    finally:
        repartitioned.unpersist()


def _category_token_sql(name: str) -> str:
    return f"concat_ws('=', '{name}', lower(trim({name})))"


def is_trained(model: PipelineModel) -> bool:
    """Return whether `FeatureSpec.fit` had any examples to train a classifier on."""
    return isinstance(model.stages[-1], ClassificationModel)


def feature_names(model: PipelineModel) -> list[str]:
    """Return feature names in vector order. Hash slots are named `<column>#<index>`."""
    _, encoder, assembler, *_ = model.stages
    numeric_names = [
        name.removeprefix("feature_") for name in assembler.getInputCols()[:-1]
    ]
    return [*numeric_names, *encoder.vocabulary]


def fit_regression(
    regression: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit the regression, then save and reload the model to drop its training summary.

    The summary references the SparkSession. In Spark 4.1, a session that has observed metrics (as
    the cleaning job does) can no longer be serialized to the executors with a model.
    """
    spark = training.sparkSession
    with passing_folder(spark, get_shared_folder(spark), "regression") as folder:
        regression.fit(training).save(f"{folder}/model")
        return LogisticRegressionModel.load(f"{folder}/model")


def save(model: PipelineModel, spark: SparkSession, folder: str) -> None:
    """Save the model, including its preprocessing stages, to `<folder>/model`."""
    model.write().overwrite().save(require_safe_to_overwrite(spark, f"{folder}/model"))


def load(folder: str) -> PipelineModel:
    """Load a model written by `save`."""
    return PipelineModel.load(f"{folder}/model")


def probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]
