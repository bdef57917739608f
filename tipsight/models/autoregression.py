"""Logistic autoregressive models of tip probability, given the user's previous tips.

Functions that take `orders_with_tips` scan it several times, so materialize the output of
`with_tips` first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.errors import NotEnoughData
from tipsight.functions.calendar import calendar_indicators
from tipsight.models import logistic
from tipsight.models.logistic import LogisticModel
from tipsight.operators import metrics
from tipsight.operators.autocorrelation import (
    MIN_TIPS,
    pooled_autocorrelation_from_tipped,
    with_partial_autocorrelation,
)
from tipsight.operators.blocks import BlockPartitioner
from tipsight.operators.frames import explode_records
from tipsight.operators.labels import (
    filter_dated,
    labelled_orders,
    expand_orders_by_category,
    filter_labelled,
    predicted_tip,
)
from tipsight.operators.tip_history import (
    lag_names,
    build_user_blocks,
    with_previous_tips,
)
from tipsight.sources.storage import Materialiser, Workspace, materialize


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its `n_rows` training orders, aggregated into weighted `cells`.

    `model` is None unless the training data contains both classes.
    """

    model: LogisticModel | None
    cells: DataFrame
    n_rows: int


def select_ar_order(orders_with_tips: DataFrame) -> tuple[int | None, DataFrame]:
    """Return the AR order selected by partial autocorrelation, and the correlations per lag.

    The AR order is None if there are too few tip labels or they are all equal.
    """
    correlations = materialize(
        with_partial_autocorrelation(
            pooled_autocorrelation_from_tipped(orders_with_tips)
        )
    )
    first_row = correlations.first()
    return (first_row.ar_order if first_row else None), correlations


def select_complete_histories(
    labelled_df: DataFrame, num_lags: int, partitioner: BlockPartitioner
) -> DataFrame:
    """Add lagged tip columns and keep orders with at least `num_lags` earlier labelled orders."""
    lag_cols = lag_names(num_lags)
    return with_previous_tips(labelled_df, lag_cols, partitioner).dropna(
        subset=lag_cols[-1]
    )


def train(
    orders_with_tips: DataFrame,
    num_lags: int,
    with_calendar: bool = False,
    keep: Materialiser = materialize,
) -> TrainingResult:
    """Fit one pooled model across users on lagged tips and, optionally, weekday and hour.

    The calendar model also trains on undated orders, whose indicators are all 0.
    """
    indicators = calendar_indicators("order_date") if with_calendar else {}
    labelled_df = filter_labelled(
        orders_with_tips if with_calendar else filter_dated(orders_with_tips)
    )
    train_df = select_complete_histories(
        labelled_df, num_lags, build_user_blocks(orders_with_tips)
    ).withColumns(indicators)
    feature_cols = [*lag_names(num_lags), *indicators]
    cells = keep(logistic.aggregate_indicator_cells(train_df, feature_cols))
    n_rows, min_label, max_label = cells.agg(
        F.sum("weight"), F.min("tip"), F.max("tip")
    ).first()
    model = logistic.fit(cells, feature_cols) if min_label != max_label else None
    return TrainingResult(model, cells, n_rows or 0)


def evaluate_in_sample(model: LogisticModel, cells: DataFrame) -> DataFrame:
    """Return one row with the model's `accuracy`, `auc` and mean `log_loss` on its training cells."""
    scored_df = cells.select("tip", "weight", model.probability().alias("score"))
    is_correct = predicted_tip("score") == F.col("tip")
    likelihood = F.when(F.col("tip") == 1, F.col("score")).otherwise(1 - F.col("score"))
    weight = F.col("weight")
    return scored_df.agg(
        (F.sum(weight * is_correct.cast("int")) / F.sum(weight)).alias("accuracy"),
        (F.sum(-weight * F.log(likelihood)) / F.sum(weight)).alias("log_loss"),
    ).select(
        "accuracy",
        metrics.roc_auc(scored_df, weight="weight").select("auc").scalar().alias("auc"),
        "log_loss",
    )


def compare_ar_orders(
    orders: DataFrame, tips: DataFrame, ar_orders: Sequence[int] = (1, 2)
) -> DataFrame:
    """Fit one model per AR order and return its coefficients, confusion counts, accuracy and AUC.

    All models share one pass over the orders. A model trained without both classes reports only
    `n_rows`.
    """
    lag_cols = lag_names(max(ar_orders))
    lagged_df = with_previous_tips(
        filter_dated(labelled_orders(orders, tips)), lag_cols, build_user_blocks(orders)
    )
    # A zero-weight cell keeps a model in the result even if no order has enough history.
    placeholder_cell = orders.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in [*lag_cols, "tip", "weight"])
    )
    # A lag that a model does not use is set to 0, which leaves its coefficient at 0.
    model_features = (
        {
            "ar_order": p,
            **{name: F.col(name) if k < p else 0 for k, name in enumerate(lag_cols)},
        }
        for p in ar_orders
    )
    cells = logistic.aggregate_training_cells(lagged_df, lag_cols).unionByName(
        placeholder_cell
    )
    model_cells = cells.select(
        explode_records(model_features), "tip", "weight"
    ).dropna()
    scored_df = materialize(logistic.fit_per_group(model_cells, lag_cols, ["ar_order"]))

    predictions_df = scored_df.dropna(subset="score").withColumn(
        "predicted", predicted_tip("score")
    )
    confusion_df = metrics.confusion_counts(predictions_df, ["ar_order"], "weight")
    auc_df = metrics.roc_auc(predictions_df, ["ar_order"], "weight", few_scores=True)
    coefficients = F.first("coefficients")
    models_df = scored_df.groupBy("ar_order").agg(
        F.sum("weight").alias("n_rows"),
        coefficients[0].alias("intercept"),
        *(
            F.when(F.col("ar_order") >= k, coefficients[k]).alias(f"weight_{k}")
            for k in range(1, len(lag_cols) + 1)
        ),
    )
    return (
        models_df.join(confusion_df, "ar_order", "left")
        .withColumn("accuracy", metrics.accuracy())
        .join(auc_df.select("ar_order", "auc"), "ar_order", "left")
    )


def fit_two_lag_models_by_category(
    orders: DataFrame, order_lines: DataFrame, tips: DataFrame, category_col: str
) -> DataFrame:
    """Fit an AR(2) model per order line category and return its four conditional tip probabilities.

    For example, `p_10` applies when the previous order was tipped and the one before it was not.
    All four are null if the category has only one class.
    """
    lag_cols = lag_names(2)
    histories = select_complete_histories(
        filter_dated(labelled_orders(orders, tips)), 2, build_user_blocks(orders)
    )
    category_orders = expand_orders_by_category(histories, order_lines, category_col)
    cells = logistic.aggregate_training_cells(category_orders, lag_cols, [category_col])
    intercept, weight_1, weight_2 = (F.first("coefficients")[k] for k in range(3))
    probabilities = (
        logistic.logistic(intercept + lag_1 * weight_1 + lag_2 * weight_2).alias(
            f"p_{lag_1}{lag_2}"
        )
        for lag_1, lag_2 in product((0, 1), repeat=2)
    )
    by_category = logistic.fit_per_group(cells, lag_cols, [category_col]).groupBy(
        category_col
    )
    return by_category.agg(F.sum("weight").alias("n_rows"), *probabilities)


@dataclass(frozen=True)
class TipImputer:
    """Imputes missing tips with an autoregressive model, using `mean_tip` for missing lags."""

    model: LogisticModel
    mean_tip: float

    @classmethod
    def train(
        cls, orders_with_tips: DataFrame, num_lags: int | None = None
    ) -> TipImputer:
        """Train with `num_lags` lags, defaulting to the order chosen by `select_ar_order`."""
        num_lags = num_lags or select_ar_order(orders_with_tips)[0]
        if num_lags is None:
            raise NotEnoughData(
                f"Choosing the lags needs {MIN_TIPS} labels, not all of them equal"
            )
        with Workspace(orders_with_tips.sparkSession) as workspace:
            model = train(orders_with_tips, num_lags, keep=workspace.materialize).model
        if model is None:
            raise NotEnoughData(
                f"The orders with {num_lags} earlier tips do not hold both classes"
            )
        return cls(model, orders_with_tips.agg(F.avg("tip")).first()[0])

    def with_features(self, orders_with_tips: DataFrame) -> DataFrame:
        """Add the model's lag features to every order, computed from known tips only."""
        lag_cols = list(self.model.weights)
        lagged_df = with_previous_tips(
            orders_with_tips, lag_cols, build_user_blocks(orders_with_tips)
        )
        return lagged_df.withColumns(
            {name: F.coalesce(name, F.lit(self.mean_tip)) for name in lag_cols}
        )

    def fill(self, orders_with_tips: DataFrame) -> DataFrame:
        """Impute null `tip` values, preserving known ones. Only imputed rows get a `tip_proba`."""
        probability = F.when(F.col("tip").isNull(), self.model.probability())
        return self.with_features(orders_with_tips).select(
            *orders_with_tips.drop("tip").columns,
            F.coalesce("tip", predicted_tip(probability)).alias("tip"),
            probability.alias("tip_proba"),
        )
