"""End-to-end pipeline: warehouse load, features, predictions and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.models.forest import ForestSettings
from tipsight.operators.frames import union_all
from tipsight.plans import warehouse
from tipsight.plans.features import build_features
from tipsight.plans.forecasts import save_forecast
from tipsight.plans.prediction import PREDICTIONS_FILE, train_and_evaluate
from tipsight.reporting import log
from tipsight.sources.csv_files import write_csv
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import child


def run_everything(
    inputs: Inputs,
    output: str,
    database: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run all four stages and return the `row_count` for each `output_name`.

    Features are built first because that stage validates the inputs. The warehouse load can resume
    after an interruption; the other outputs are overwritten.
    """
    features = build_features(inputs, output)

    def save_predictions() -> DataFrame:
        predictions = train_and_evaluate(features, forest).predictions()
        if predictions.isEmpty():
            log.warning("Every order is labelled, so there are no predictions to save")
        else:
            write_csv(predictions, child(output, PREDICTIONS_FILE))
        return predictions

    load_summary, predictions, forecast = run_concurrently(
        inputs.spark,
        lambda: warehouse.resume_load(inputs, output, database),
        save_predictions,
        lambda: save_forecast(inputs, output),
    )
    outputs = {"features": features, "predictions": predictions, "forecast": forecast}
    output_counts = (
        df.select(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    )
    table_counts = load_summary.select(
        F.col("table_name").alias("output_name"), "row_count"
    )
    return union_all([table_counts, *output_counts])
