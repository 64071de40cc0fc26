"""Exact score discrimination metrics (AUC and KS), computed without a pairwise join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.numbers import safe_divide, total
from loanbook.functions.risk import has_defaulted
from loanbook.metrics.portfolio import DELINQUENCY_STATE_COLUMNS
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import assign_range_blocks, with_preceding_aggregates
from loanbook.operators.reshape import OVERALL, single_row_df, make_struct
from loanbook.schemas import LOANS


def compute_auc_ks(loans: DataFrame, group_col: str) -> DataFrame:
    """Compute ROC AUC and the Kolmogorov-Smirnov statistic per non-null value of `group_col`.

    `loans` needs a `score` column (lower is riskier) and a boolean `bad` label. Both metrics use
    cumulative counts over the distinct scores and are null unless both classes are present.
    """
    counts = loans.groupBy(group_col, "score").agg(
        F.count_if("bad").alias("bads"), F.count_if(~F.col("bad")).alias("goods")
    )
    counts = assign_range_blocks(counts, [group_col, "score"])
    bads, goods = F.col("bads"), F.col("goods")
    totals = counts.groupBy(group_col).agg(
        total(bads).alias("bad_loans"), total(goods).alias("good_loans")
    )
    cumulative = with_preceding_aggregates(
        counts, [group_col], ["score"], sums={"bads_below": bads, "goods_below": goods}
    )
    total_bad = F.col("bad_loans")
    total_good = F.col("good_loans")
    concordant_pairs = F.sum(goods * (F.col("bads_below") + bads / 2))
    cdf_diff = safe_divide(F.col("bads_below") + bads, total_bad) - safe_divide(
        F.col("goods_below") + goods, total_good
    )
    return (
        cumulative.join(totals, group_col)
        .groupBy(group_col, total_bad, total_good)
        .agg(
            safe_divide(concordant_pairs, total_bad.cast("double") * total_good).alias(
                "auc"
            ),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )


def score_discrimination(book: Book) -> DataFrame:
    """Compute AUC and KS for credit score as a predictor of default, overall and by segment."""
    segment = F.col("segment")
    overall = make_struct(scope=OVERALL, segment=F.lit(None).cast("string"))
    scopes = F.when(segment.isNull(), F.array(overall)).otherwise(
        F.array(overall, make_struct(scope="segment", segment=segment))
    )
    loans = (
        book.select(LOANS, "segment", "credit_score", *DELINQUENCY_STATE_COLUMNS)
        .filter(F.col("credit_score").isNotNull())
        .select(
            F.explode(scopes).alias("group"),
            F.col("credit_score").alias("score"),
            has_defaulted().alias("bad"),
        )
    )
    # An unlabeled placeholder ensures the overall row is returned even for an empty book.
    placeholder = single_row_df(book.spark, overall.alias("group"))
    metrics = compute_auc_ks(union_by_name([loans, placeholder]), "group")
    return metrics.select("group.*", "bad_loans", "good_loans", "auc", "ks")
