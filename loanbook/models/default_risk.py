"""Probability of default models, based on information available at origination.

Days past due and status define the label, so they are excluded from the features, as are IDs.
Every fifth loan is held out from training and tuning for evaluation.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.numbers import total, integer_divide
from loanbook.functions.risk import AS_OF_DATE, has_defaulted
from loanbook.metrics.discrimination import compute_auc_ks
from loanbook.metrics.portfolio import DELINQUENCY_STATE_COLUMNS
from loanbook.models import classifier
from loanbook.models.classifier import (
    FeatureSpec,
    clip_sql,
    feature_names,
    is_trained,
    probability,
)
from loanbook.operators.ordering import with_global_row_number
from loanbook.operators.reshape import explode_to_rows, single_row_df, make_struct
from loanbook.schemas import LOANS, SEQ
from loanbook.session import map_concurrently, run_concurrently
from loanbook.sources.csv_files import write_report
from loanbook.sources.scratch import stash

HOLDOUT_EVERY = 5
VALIDATE_EVERY = 4
DEPTHS = (2, 3)
GRADES = 10

_AGE = clip_sql(f"datediff(DATE '{AS_OF_DATE}', disbursement_date) / 30.4375D", 0, 120)
_TENOR = clip_sql("tenor_months", 1, 600)

# Numeric features, grouped by the input column a credit officer would cite as the risk factor.
# Default risk takes some months to build and then plateaus, so loan age has several transforms.
NUMBERS = {
    "credit_score": {"score": "credit_score"},
    "principal_amount": {"log_principal": "log1p(abs(principal_amount))"},
    "interest_rate": {"rate": clip_sql("interest_rate", 0, 100)},
    "tenor_months": {"log_tenor": f"ln({_TENOR})"},
    "disbursement_date": {
        "log_age": f"log1p({_AGE})",
        "early_age": clip_sql(_AGE, 3, 7),
        "log_months_at_risk": f"log1p(if({_AGE} > {_TENOR}, {_TENOR}, {_AGE}))",
    },
}
FEATURES = FeatureSpec(
    numbers={
        name: sql
        for numeric_features in NUMBERS.values()
        for name, sql in numeric_features.items()
    },
    labels={"segment": 32, "state": 256, "loan_type": 32},
)
INPUTS = (*NUMBERS, *FEATURES.labels)


def build_loan_examples(book: Book) -> DataFrame:
    """Return each loan's model inputs, default label and holdout flag, materialized for reuse."""
    loans = book.select(LOANS, SEQ, "loan_id", *INPUTS, *DELINQUENCY_STATE_COLUMNS)
    is_holdout = (F.col(SEQ) % HOLDOUT_EVERY == 0).alias("holdout")
    return stash(
        loans.select(
            SEQ, "loan_id", is_holdout, has_defaulted().alias("defaulted"), *INPUTS
        )
    )


def _fit(examples: DataFrame, fit_model: Callable[[DataFrame], Model]) -> PipelineModel:
    return FEATURES.fit(
        examples.filter(~F.col("holdout")), F.col("defaulted"), fit_model, [SEQ]
    )


def fit_logistic(examples: DataFrame) -> PipelineModel:
    """Fit a lightly regularized logistic regression on the non-holdout rows."""
    regression = LogisticRegression(
        regParam=0.004, elasticNetParam=0.5, maxIter=40, tol=1e-4
    )
    return _fit(examples, partial(classifier.fit_regression, regression))


def fit_boosted(examples: DataFrame) -> PipelineModel:
    """Fit boosted trees, tuning depth by log loss on a validation split of the training rows."""
    return _fit(examples, _fit_tuned_gbt)


def _build_gbt_classifier(depth: int) -> GBTClassifier:
    return GBTClassifier(
        maxIter=20, maxDepth=depth, stepSize=0.25, minInstancesPerNode=20, seed=42
    )


def _fit_tuned_gbt(training: DataFrame) -> Model:
    # Exclude the first row from validation so the training split is never empty.
    (min_seq,) = training.agg(F.min(SEQ)).first()
    is_validation = (F.xxhash64(SEQ) % VALIDATE_EVERY == 0) & (F.col(SEQ) != min_seq)

    def compute_log_loss(depth: int) -> float:
        predictions = (
            _build_gbt_classifier(depth)
            .fit(training.filter(~is_validation))
            .transform(training.filter(is_validation))
        )
        return predictions.agg(
            total(-F.log1p(-F.abs(F.col("label") - probability())))
        ).first()[0]

    _, best_depth = min(
        zip(map_concurrently(training.sparkSession, compute_log_loss, DEPTHS), DEPTHS)
    )
    return _build_gbt_classifier(best_depth).fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each loan's predicted `default_probability` and actual outcome."""
    return model.transform(examples).select(
        SEQ,
        "loan_id",
        "holdout",
        "defaulted",
        probability().alias("default_probability"),
    )


def with_risk_grades(scores: DataFrame) -> DataFrame:
    """Add `risk_grade`, the default probability decile from 1 (safest) to 10 (riskiest)."""
    ranked_scores = with_global_row_number(scores, ["default_probability", SEQ], "rank")
    loan_count = scores.agg(F.count("*")).scalar()
    grade = integer_divide((F.col("rank") - 1) * GRADES, loan_count) + 1
    return ranked_scores.select(*scores.columns, grade.cast("int").alias("risk_grade"))


def holdout_quality(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Compute holdout AUC and KS for the model and for a credit score baseline."""
    rankings = explode_to_rows(
        [
            {"ranking": "model", "score": -probability()},
            {"ranking": "credit_score", "score": F.col("credit_score")},
        ]
    )
    predictions = model.transform(examples.filter("holdout"))
    return compute_auc_ks(
        predictions.select(rankings, F.col("defaulted").alias("bad")), "ranking"
    )


def feature_weights(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return regression coefficients or GBT feature importances, or no rows if untrained.

    Each hash slot is named after its most frequent category in `examples`; unused ones are omitted.
    """
    spark = examples.sparkSession
    final_stage = model.stages[-1]
    names = feature_names(model)
    if not is_trained(model):
        return single_row_df(spark, F.lit("").alias("feature")).limit(0)
    if hasattr(final_stage, "coefficients"):
        weight_column = "coefficient"
        names = ["intercept", *names]
        values = [final_stage.intercept]
        values += final_stage.coefficients.toArray().tolist()
    else:
        weight_column = "importance"
        values = final_stage.featureImportances.toArray().tolist()
    weights = single_row_df(
        spark,
        F.explode(_map_literal(dict(zip(names, values)))).alias("slot", weight_column),
    )
    return (
        weights.join(FEATURES.slot_labels(examples), "slot", "left")
        .filter(F.col("label").isNotNull() | ~F.col("slot").contains("#"))
        .select(F.coalesce("label", "slot").alias("feature"), weight_column)
    )


def _map_literal(numbers: dict[str, float]) -> Column:
    """Build a map column from a single JSON literal rather than one literal per entry."""
    return F.from_json(F.lit(json.dumps(numbers)), "map<string, double>")


def save_with_report(model: PipelineModel, examples: DataFrame, folder: str) -> None:
    """Save the full model pipeline and write the `features` and `holdout_quality` CSV reports."""
    run_concurrently(
        examples.sparkSession,
        partial(classifier.save, model, examples.sparkSession, folder),
        lambda: write_report(feature_weights(model, examples), f"{folder}/features"),
        lambda: write_report(
            holdout_quality(model, examples), f"{folder}/holdout_quality"
        ),
    )


def top_risk_factors(
    model: PipelineModel, examples: DataFrame, most: int = 3
) -> DataFrame:
    """Return the inputs that increase each loan's risk the most under a logistic `model`.

    An input's contribution is the log-odds it adds relative to the average loan; contributions sum
    to the total difference. A loan with no positive contribution gets one row with a null reason.
    """
    predictions = model.transform(examples)
    contributions = [
        make_struct(
            log_odds_added=contribution,
            feature=input_column,
            feature_value=F.col(input_column).cast("string"),
        )
        for input_column, contribution in _feature_contributions(
            model, predictions
        ).items()
    ]
    top_contributions = F.posexplode_outer(
        F.slice(F.sort_array(F.array(*contributions), asc=False), 1, most)
    )
    increases_risk = F.col("col.log_odds_added") > 0
    rank = F.col("pos") + 1
    return (
        predictions.withColumn("x", vector_to_array(F.col("features")))
        .select(
            SEQ,
            "loan_id",
            probability().alias("default_probability"),
            top_contributions,
        )
        .filter(increases_risk | (rank == 1))
        .withColumn(
            "reason", F.when(increases_risk, F.struct(rank.alias("reason_no"), "col.*"))
        )
        .select(SEQ, "loan_id", "default_probability", "reason.*")
    )


def _feature_contributions(
    model: PipelineModel, predictions: DataFrame
) -> dict[str, Column]:
    """Return each input's log-odds contribution, computed from the `x` and `slots` arrays."""
    names = feature_names(model)
    weights = means = [0.0] * len(names)
    if is_trained(model) and not predictions.isEmpty():
        weights = model.stages[-1].coefficients.toArray().tolist()
        means = (
            predictions.agg(Summarizer.mean(F.col("features")))
            .first()[0]
            .toArray()
            .tolist()
        )

    def compute_contribution(input_column: str) -> Column:
        numeric_features = NUMBERS.get(input_column, ())
        feature_indices = [
            i
            for i, name in enumerate(names)
            if name.partition("#")[0] in (input_column, *numeric_features)
        ]
        baseline = sum(weights[i] * means[i] for i in feature_indices)
        if numeric_features:
            return sum(F.col("x")[i] * weights[i] for i in feature_indices) - baseline
        slot = F.col("slots")[list(FEATURES.labels).index(input_column)]
        return (
            _map_literal({names[i]: weights[i] for i in feature_indices})[slot]
            - baseline
        )

    return {input_column: compute_contribution(input_column) for input_column in INPUTS}
