"""Evaluation metrics for tip predictions, overall or per group.

Input DataFrames contain the `tip` label and either `predicted` (0 or 1) or a `score`. For
pre-aggregated input, `weight` names the column with each row's order count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.functions.numeric import ratio_or_zero
from tipsight.operators.blocks import BlockPartitioner, build_range_blocks
from tipsight.operators.frames import alias_columns, explode_records
from tipsight.operators.sequences import with_running_totals
from tipsight.sources.storage import materialize

# Column name for each (actual, predicted) cell of the confusion matrix.
OUTCOME_COLUMNS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group with the four confusion counts used to derive other metrics."""
    counts = {
        name: _weighted_count(
            (F.col("tip") == actual) & (F.col("predicted") == predicted), weight
        )
        for (actual, predicted), name in OUTCOME_COLUMNS.items()
    }
    return predictions.groupBy(*keys).agg(*alias_columns(counts))


def confusion_matrix(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of `actual`, `predicted` and `n_orders` per group."""
    cells = (
        {"actual": actual, "predicted": predicted, "n_orders": F.col(name)}
        for (actual, predicted), name in OUTCOME_COLUMNS.items()
    )
    return counts.select(*keys, explode_records(cells))


def accuracy() -> Column:
    """Return the accuracy for a row of confusion counts, or null if there are no predictions."""
    return F.try_divide(
        _outcome_count(0, 0) + _outcome_count(1, 1), _support(0) + _support(1)
    )


def binary_metrics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and the tipped class's precision, recall and F1 from confusion counts."""
    tip_metrics = {f"tip_{name}": value for name, value in _class_metrics(1).items()}
    overall_metrics = {"n_orders": _support(0) + _support(1), "accuracy": accuracy()}
    return counts.select(*keys, *alias_columns({**overall_metrics, **tip_metrics}))


def classification_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with `macro` and `weighted` averages."""
    untipped_metrics = _class_metrics(0)
    tipped_metrics = _class_metrics(1)

    def build_row(
        row_name: str, untipped_weight: Column, tipped_weight: Column, support: Column
    ):
        metrics = {
            f"class_{name}": ratio_or_zero(
                untipped_metrics[name] * untipped_weight
                + tipped_metrics[name] * tipped_weight,
                untipped_weight + tipped_weight,
            )
            for name in tipped_metrics
        }
        return {"row_name": row_name, **metrics, "support": support}

    zero = F.lit(0)
    one = F.lit(1)
    total = _support(0) + _support(1)
    rows = [
        build_row("0", one, zero, _support(0)),
        build_row("1", zero, one, _support(1)),
        build_row("macro", one, one, total),
        build_row("weighted", _support(0), _support(1), total),
    ]
    return counts.select(*keys, explode_records(rows))


def roc_auc(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    weight: str | None = None,
    *,
    few_scores: bool = False,
) -> DataFrame:
    """Compute `n_tipped`, `n_untipped` and the exact ROC AUC, giving tied scores half credit.

    There may be as many distinct scores as orders, so they are ranked in range-partitioned blocks.
    Set `few_scores` to skip this partitioning for models with low-cardinality scores.
    """
    score_counts = predictions.groupBy(*keys, "score").agg(
        _weighted_count(F.col("tip") == 1, weight).alias("tipped"),
        _weighted_count(F.col("tip") == 0, weight).alias("untipped"),
    )
    blocks = BlockPartitioner()
    if not few_scores:
        score_counts = materialize(score_counts)
        blocks = build_range_blocks(score_counts, ["score"])
    cumulative = with_running_totals(
        score_counts,
        {"lower": F.col("untipped")},
        keys=keys,
        order=["score"],
        blocks=blocks,
    )
    u_statistic = F.sum(F.col("tipped") * (F.col("lower") + F.col("untipped") / 2))
    n_pairs = F.sum("tipped").cast("double") * F.sum("untipped")
    return cumulative.groupBy(*keys).agg(
        F.coalesce(F.sum("tipped"), F.lit(0)).alias("n_tipped"),
        F.coalesce(F.sum("untipped"), F.lit(0)).alias("n_untipped"),
        F.try_divide(u_statistic, n_pairs).alias("auc"),
    )


def approximate_roc_auc(
    predictions: DataFrame, keys: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Approximate `roc_auc` within `max_error`, using a mergeable sketch per class to avoid a sort.

    Evenly spaced quantiles approximate each class's score distribution to within half the spacing
    plus the sketch's rank error. The AUC error is bounded by the sum of both classes' errors.
    """
    n_quantiles = int(2 / max_error)
    probabilities = F.lit([(i + 0.5) / n_quantiles for i in range(n_quantiles)])

    def estimate_quantiles(label: int) -> Column:
        class_score = F.when(F.col("tip") == label, F.col("score"))
        return F.percentile_approx(class_score, probabilities, 4 * n_quantiles)

    class_quantiles = predictions.groupBy(*keys).agg(
        F.count_if(F.col("tip") == 1).alias("n_tipped"),
        F.count_if(F.col("tip") == 0).alias("n_untipped"),
        estimate_quantiles(1).alias("tipped"),
        estimate_quantiles(0).alias("untipped"),
    )

    def update_u_statistic(acc: Column, score: Column) -> Column:
        n_lower = F.size(F.filter("untipped", lambda x: x < score))
        n_lower_or_equal = F.size(F.filter("untipped", lambda x: x <= score))
        return acc + (n_lower + n_lower_or_equal) / 2

    auc = F.when(
        F.col("n_untipped") > 0,
        F.aggregate("tipped", F.lit(0.0), update_u_statistic) / n_quantiles**2,
    )
    return class_quantiles.select(*keys, "n_tipped", "n_untipped", auc.alias("auc"))


def _weighted_count(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def _outcome_count(actual: int, predicted: int) -> Column:
    return F.col(OUTCOME_COLUMNS[actual, predicted])


def _support(actual: int) -> Column:
    return _outcome_count(actual, 0) + _outcome_count(actual, 1)


def _class_metrics(label: int) -> dict[str, Column]:
    n_correct = _outcome_count(label, label)
    n_predicted = _outcome_count(0, label) + _outcome_count(1, label)
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, _support(label)),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + _support(label)),
    }
