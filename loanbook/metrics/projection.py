"""Portfolio projections based on historical roll rates between loan states.

The observed transitions define a Markov chain over the seven states. Counting transitions is the
expensive step; the chain itself is a 7 x 7 transition matrix stored in a column.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.matrices import (
    multiply_vector_matrix_power,
    square_matrix_repeatedly,
)
from loanbook.functions.numbers import null_to_zero
from loanbook.functions.risk import (
    BUCKETS,
    REPORTING_MONTH,
    LOAN_STATES,
    WRITTEN_OFF,
    dpd_bucket,
)
from loanbook.metrics.history import monthly_transitions
from loanbook.metrics.portfolio import active_loans
from loanbook.metrics.schedule import BALANCE_INPUT_COLUMNS, with_balance
from loanbook.schemas import LOANS

MATRIX_SQUARINGS = 48
"""Run the chain for 2 ** 48 months, enough to converge for any observable transition rate."""


def _delinquency_states_array() -> Column:
    return F.lit(list(LOAN_STATES))


def _collect_map(key: Column, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def transition_matrices(transitions: DataFrame, *keys: str) -> DataFrame:
    """Build one transition `matrix` per group of `transitions`.

    Terminal states and buckets with no observed transitions are absorbing.
    """
    counts = (
        transitions.filter(F.col("from_standing").isin(*BUCKETS))
        .groupBy(*keys, "from_standing", "to_standing")
        .count()
        .groupBy(*keys)
        .agg(
            _collect_map(F.array("from_standing", "to_standing"), "count").alias(
                "counts"
            )
        )
    )

    def build_matrix_row(from_state: Column) -> Column:
        def get_transition_count(to_state: Column) -> Column:
            return null_to_zero(F.col("counts")[F.array(from_state, to_state)])

        row_total = F.aggregate(
            _delinquency_states_array(),
            F.lit(0.0),
            lambda acc, state: acc + get_transition_count(state),
        )
        probabilities = F.transform(
            _delinquency_states_array(),
            lambda state: get_transition_count(state) / row_total,
        )
        identity_row = F.transform(
            _delinquency_states_array(),
            lambda state: (state == from_state).cast("double"),
        )
        return F.when(row_total > 0, probabilities).otherwise(identity_row)

    return counts.select(
        *keys,
        F.transform(_delinquency_states_array(), build_matrix_row).alias("matrix"),
    )


def _active_by_bucket(book: Book, *keys: str) -> DataFrame:
    return (
        active_loans(book, *keys, "principal_amount")
        .groupBy(*keys, dpd_bucket().alias("dpd_bucket"))
        .agg(
            F.count("*").alias("active_loans"),
            F.sum("principal_amount").cast("double").alias("exposure"),
        )
    )


def roll_rate_projection(
    book: Book, snapshots: DataFrame, months: int = 12
) -> DataFrame:
    """Project the expected loan count and principal per state, from now to `months` ahead."""
    measures = {"expected_loans": "active_loans", "expected_principal": "exposure"}
    current_distribution = _active_by_bucket(book).agg(
        *(
            _collect_map(F.col("dpd_bucket"), source_column).alias(name)
            for name, source_column in measures.items()
        )
    )

    def project_measure(name: str) -> Column:
        initial_vector = F.transform(
            _delinquency_states_array(),
            lambda state: null_to_zero(F.col(name)[state]).cast("double"),
        )
        return multiply_vector_matrix_power(
            initial_vector, F.col("matrix"), F.col("months_ahead")
        ).alias(name)

    projections = F.arrays_zip(
        _delinquency_states_array().alias("standing"), *map(project_measure, measures)
    )
    return (
        current_distribution.withColumn(
            "matrix", transition_matrices(monthly_transitions(snapshots)).scalar()
        )
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .select("months_ahead", F.inline(projections))
    )


def with_write_off_probability(
    summary: DataFrame, book: Book, snapshots: DataFrame
) -> DataFrame:
    """Add the lifetime write-off probability to a summary by `loan_type` and `dpd_bucket`.

    Each loan type, including null, has its own Markov chain. A type with no observed transitions
    never changes state, so its probability is zero.
    """
    transitions = monthly_transitions(snapshots).join(
        book.select(LOANS, "loan_id", "loan_type"), "loan_id"
    )
    limiting_distributions = F.arrays_zip(
        _delinquency_states_array().alias("start"),
        square_matrix_repeatedly(F.col("matrix"), MATRIX_SQUARINGS).alias("fates"),
    )
    lifetime_probabilities = transition_matrices(transitions, "loan_type").select(
        F.col("loan_type").alias("chain"), F.inline(limiting_distributions)
    )
    join_condition = F.col("loan_type").eqNullSafe(F.col("chain")) & (
        F.col("dpd_bucket") == F.col("start")
    )
    write_off_probability = F.least(
        null_to_zero(F.col("fates")[LOAN_STATES.index(WRITTEN_OFF)]), F.lit(1.0)
    )
    return summary.join(lifetime_probabilities, join_condition, "left").select(
        *summary.columns, write_off_probability.alias("write_off_probability")
    )


def lifetime_write_off_risk(book: Book, snapshots: DataFrame) -> DataFrame:
    """Return lifetime write-off probability and expected write-off by loan type and bucket."""
    exposures = _active_by_bucket(book, "loan_type").filter(
        F.col("loan_type").isNotNull()
    )
    expected_write_off = F.col("exposure") * F.col("write_off_probability")
    risk_summary = with_write_off_probability(exposures, book, snapshots)
    return risk_summary.withColumn("expected_write_off", expected_write_off)


def expected_credit_loss(
    book: Book,
    snapshots: DataFrame,
    through: date = REPORTING_MONTH,
    loss_share: float = 1.0,
) -> DataFrame:
    """Compute outstanding balance x write-off probability x `loss_share` by loan type and bucket.

    `loss_share` is the loss given default (LGD): the unrecovered fraction of a written-off balance.
    """
    if not 0 <= loss_share <= 1:
        raise ValueError(f"loss_share must be between 0 and 1, not {loss_share}")
    balances = (
        with_balance(
            book,
            active_loans(book, "loan_id", "loan_type", *BALANCE_INPUT_COLUMNS),
            through,
        )
        .groupBy("loan_type", dpd_bucket().alias("dpd_bucket"))
        .agg(F.count("*").alias("active_loans"), F.sum("balance").alias("balance"))
    )
    expected_loss = F.col("balance") * F.col("write_off_probability") * loss_share
    return with_write_off_probability(balances, book, snapshots).withColumn(
        "expected_loss", expected_loss
    )
