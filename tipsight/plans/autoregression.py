"""Jobs that fit and apply autoregressive models on users' tip histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.models import autoregression
from tipsight.operators.autocorrelation import MIN_TIPS
from tipsight.operators.frames import create_literal_df
from tipsight.operators.labels import with_tips
from tipsight.reporting import log, warn_about_findings
from tipsight.sources.csv_files import write_csv
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import Workspace, child, materialize, store

FILLED_TABLE = "filled_orders"
SCORED_FILE = "filled_tips.csv"

_METRIC_COLUMNS = {
    "ar_order": "int",
    "n_rows": "bigint",
    "accuracy": "double",
    "auc": "double",
    "log_loss": "double",
}


@dataclass(frozen=True)
class AutoOrderResult:
    """In-sample model metrics and the correlations used to select the AR order."""

    quality: DataFrame
    correlations: DataFrame


def compare_ar1_and_ar2(inputs: Inputs) -> DataFrame:
    """Fit AR(1) and AR(2) models and return their metrics for comparison."""
    models_df = materialize(
        autoregression.compare_ar_orders(inputs.orders, inputs.tips)
    )
    skipped_df = models_df.filter(F.col("intercept").isNull()).select(
        "ar_order", "n_rows"
    )
    warn_about_findings("Fits skipped for lack of a class", skipped_df)
    return models_df


def fit_auto_order_model(
    inputs: Inputs, with_calendar: bool = False
) -> AutoOrderResult:
    """Select the AR order from the partial autocorrelation, then fit and evaluate the model.

    `with_calendar` adds weekday and hour indicators to the lag features.
    """
    with Workspace(inputs.spark) as workspace:
        orders_with_tips = workspace.materialize(with_tips(inputs.orders, inputs.tips))
        lags, correlations_df = autoregression.select_ar_order(orders_with_tips)
        if lags is None:
            log.warning(
                "Fit skipped: it needs %d labels, not all of them equal", MIN_TIPS
            )
            metric_rows = []
        else:
            training_result = autoregression.train(
                orders_with_tips, lags, with_calendar, workspace.materialize
            )
            metric_rows = [
                (
                    lags,
                    training_result.n_rows,
                    *_compute_training_metrics(training_result, lags),
                )
            ]
    return AutoOrderResult(
        create_literal_df(inputs.spark, metric_rows, _METRIC_COLUMNS), correlations_df
    )


def impute_missing_tips(inputs: Inputs, output: str) -> DataFrame:
    """Impute the tip of each unlabelled order from the user's earlier tips.

    Writes all orders to the `filled_orders` table and the predictions to `filled_tips.csv`.
    """
    with Workspace(inputs.spark) as workspace:
        orders_with_tips = workspace.materialize(with_tips(inputs.orders, inputs.tips))
        imputer = autoregression.TipImputer.train(orders_with_tips)
        log.info("Filling tips with %s", imputer)
        imputed_df = store(imputer.fill(orders_with_tips), child(output, FILLED_TABLE))
    predictions_df = imputed_df.dropna(subset="tip_proba").select("order_id", "tip")
    write_csv(predictions_df, child(output, SCORED_FILE))
    return imputed_df


def _compute_training_metrics(
    training_result: autoregression.TrainingResult, lags: int
) -> tuple[float | None, ...]:
    if training_result.model is None:
        log.warning("Fit skipped: the orders with %d earlier tips lack a class", lags)
        return None, None, None
    return autoregression.evaluate_in_sample(
        training_result.model, training_result.cells
    ).first()
