from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    predict_probabilities,
    fit_logistic_regression,
    load_sorted_orders,
    build_tip_lags,
)
from tests.event_log import record_events
from tests.support import read_saved_csv, collect_sorted_rows, run_sql
from tipsight import CheckFailed, NotEnoughData
from tipsight.models.autoregression import select_ar_order
from tipsight.operators.autocorrelation import pooled_autocorrelation
from tipsight.operators.labels import with_tips
from tipsight.plans import autoregression
from tipsight.queries import history, models, seasonality, streams
from tipsight.queries.sql_parts import ORDERS_WITH_TIPS_CTES
from tipsight.sources.inputs import Inputs


@pytest.fixture
def histories(make_inputs):
    """Return a factory that builds inputs from one list of tips per user."""

    def build(*tips_by_user):
        rows = [
            (user, *entry)
            for user, tips in enumerate(tips_by_user)
            for entry in enumerate(tips)
        ]
        start = datetime(2024, 1, 1)
        return make_inputs(
            orders=[
                (n, user, start + timedelta(day))
                for n, (user, day, _) in enumerate(rows)
            ],
            tips=[
                (n, bool(tip)) for n, (_, _, tip) in enumerate(rows) if tip is not None
            ],
        )

    return build


def build_training_rows(orders, num_lags):
    features = build_tip_lags(orders, num_lags).dropna()
    return features, orders.loc[features.index]


def group_order_ids_by(folder, category_col):
    order_categories = run_sql(
        folder, f"SELECT DISTINCT order_id, {category_col} FROM order_lines"
    ).to_pandas()
    return {key: rows.order_id for key, rows in order_categories.groupby(category_col)}


def test_lags_cross_user_boundaries(histories):
    inputs = histories([1] * 6, [0] * 6)
    first_lag = (
        select_ar_order(with_tips(inputs.orders, inputs.tips))[1]
        .where("lag_no = 1")
        .first()
    )
    assert (first_lag.acf, first_lag.pacf) == pytest.approx((0.75, 9 / 11))


def test_pacf_is_null_for_lags_without_a_unique_solution(histories):
    inputs = histories([0, 1] * 6)
    ar_order, correlations = select_ar_order(with_tips(inputs.orders, inputs.tips))
    assert ar_order == 1
    assert collect_sorted_rows(correlations, "lag_no", "pacf", "significant") == [
        (1, -1, True),
        *((lag, None, False) for lag in range(2, 7)),
    ]


@pytest.mark.parametrize("tips, acf_rows", [([1] * 12, 7), ([0, 1, 1] * 3, 0)])
def test_skips_fit_for_short_or_constant_series(
    histories, output, job_log, tips, acf_rows
):
    inputs = histories(tips)
    correlations = pooled_autocorrelation(inputs.orders, inputs.tips)
    assert collect_sorted_rows(correlations, "acf") == [(None,)] * acf_rows
    assert autoregression.fit_auto_order_model(inputs).quality.isEmpty()
    assert "Fit skipped" in job_log.text
    with pytest.raises(NotEnoughData):
        autoregression.impute_missing_tips(inputs, output)


def test_skips_fit_for_single_class_training_data(histories, output, job_log):
    inputs = histories(*[[0, 1]] * 8)
    assert collect_sorted_rows(autoregression.fit_auto_order_model(inputs).quality) == [
        (1, 8, None, None, None)
    ]
    comparison_df = autoregression.compare_ar1_and_ar2(inputs)
    assert collect_sorted_rows(comparison_df) == [
        (1, 8, *[None] * 9),
        (2, 0, *[None] * 9),
    ]
    assert "lack a class" in job_log.text and "lack of a class: 2" in job_log.text
    with pytest.raises(NotEnoughData, match="both classes"):
        autoregression.impute_missing_tips(inputs, output)


def test_raises_when_fit_does_not_converge(spark, small_folder, monkeypatch):
    monkeypatch.setattr("tipsight.models.logistic._MAX_PASSES", 1)
    with pytest.raises(CheckFailed, match="did not settle"):
        streams.stream_tip_scoring(spark, small_folder)


def test_partial_autocorrelation(spark, folder, tiny_blocks):
    _, pacf, ar_order = brute_force.correlations(
        load_sorted_orders(folder, "labelled").tip.values
    )
    result = (
        history.tip_partial_autocorrelation(spark, folder)
        .toPandas()
        .sort_values("lag_no")
    )
    np.testing.assert_allclose(result.pacf, pacf, atol=1e-10)
    assert (
        set(result.ar_order) == {ar_order} == {result.lag_no[result.significant].max()}
    )


def test_department_autocorrelation(spark, folder, tiny_blocks):
    orders = load_sorted_orders(folder, "labelled")
    order_ids_by_department = group_order_ids_by(folder, "department_id")
    result = (
        history.department_autocorrelation(spark, folder)
        .toPandas()
        .sort_values("lag_no")
    )
    assert set(result.department_id) == set(order_ids_by_department)
    for department, lags in result.groupby("department_id"):
        tips = orders.tip[
            orders.order_id.isin(order_ids_by_department[department])
        ].values
        acf, pacf, ar_order = brute_force.correlations(tips)
        np.testing.assert_allclose(lags[["acf", "pacf"]].T, [acf, pacf], atol=1e-10)
        assert set(lags.ar_order) == {ar_order}


def test_ar1_and_ar2_models(spark, folder):
    results = models.ar_comparison_job(spark, folder).collect()
    assert sorted(result.ar_order for result in results) == [1, 2]
    for result in results:
        features, rows = build_training_rows(
            load_sorted_orders(folder, "rated"), result.ar_order
        )
        coefficients = fit_logistic_regression(features, rows.tip)
        scores = predict_probabilities(features, coefficients)
        expected = (
            len(rows),
            *[*coefficients, None][:3],
            *np.bincount(2 * rows.tip + (scores > 0.5), minlength=4),
            np.mean(rows.tip == (scores > 0.5)),
            brute_force.compute_auc(rows.tip, scores),
        )
        assert result[1:] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("with_calendar", [False, True])
def test_auto_order_models(spark, folder, with_calendar):
    labelled = load_sorted_orders(folder, "labelled")
    ar_order = brute_force.correlations(labelled.tip.values)[2]
    features, rows = build_training_rows(
        labelled if with_calendar else labelled.dropna(), ar_order
    )
    if with_calendar:
        calendar_features = rows.order_date.dt.weekday, rows.order_date.dt.hour
        features = np.hstack([features, *map(pd.get_dummies, calendar_features)])
    scores = predict_probabilities(
        features, fit_logistic_regression(features, rows.tip)
    )
    expected = (
        ar_order,
        len(rows),
        np.mean(rows.tip == (scores > 0.5)),
        brute_force.compute_auc(rows.tip, scores),
        -np.mean(np.log(np.where(rows.tip, scores, 1 - scores))),
    )
    query = models.ar_calendar_job if with_calendar else models.ar_auto_order_job
    assert collect_sorted_rows(query(spark, folder)) == [
        pytest.approx(expected, abs=1e-8)
    ]


def predict_unlabelled_orders(folder, num_lags):
    """Return the predicted tip probability for each unlabelled order, indexed by order ID."""
    features, rows = build_training_rows(load_sorted_orders(folder, "rated"), num_lags)
    orders = load_sorted_orders(folder)
    imputed_lags = build_tip_lags(orders, num_lags).fillna(orders.tip.mean())
    scores = pd.Series(
        predict_probabilities(
            imputed_lags, fit_logistic_regression(features, rows.tip)
        ),
        orders.order_id,
    )
    return scores[orders.tip.isna().values]


def test_imputes_missing_tips(spark, folder, output):
    orders = load_sorted_orders(folder).set_index("order_id")
    expected = predict_unlabelled_orders(
        folder, brute_force.correlations(orders.tip.dropna().values)[2]
    )
    with record_events(spark) as metrics:
        imputed = autoregression.impute_missing_tips(
            Inputs(spark, folder), output
        ).toPandas()
    assert (metrics.scans_of("grocery_orders"), metrics.scans_of("order_tips")) == (
        1,
        1,
    )
    imputed = imputed.set_index("order_id", verify_integrity=True)

    assert imputed.tip_proba.dropna().to_dict() == pytest.approx(
        expected.to_dict(), abs=1e-9
    )
    predicted = (expected > 0.5).astype(int)
    assert imputed.tip.to_dict() == orders.tip.fillna(predicted).to_dict()
    saved = read_saved_csv(Path(output) / autoregression.SCORED_FILE)
    assert dict(saved.values) == predicted.to_dict()


def test_stream_tip_scoring(spark, folder):
    predictions = (
        streams.stream_tip_scoring(spark, folder).toPandas().sort_values("row_index")
    )
    requests = run_sql(folder, "FROM tip_template ORDER BY row_index").to_pandas()
    expected = requests.order_id.map(predict_unlabelled_orders(folder, 2))
    np.testing.assert_array_equal(predictions[["row_index", "order_id"]], requests)
    np.testing.assert_allclose(predictions.tip_proba, expected, atol=1e-9)
    np.testing.assert_array_equal(predictions.tip, expected.round())


def test_aisle_models(spark, folder):
    features, rows = build_training_rows(load_sorted_orders(folder, "rated"), 2)
    expected = {}
    for aisle, order_ids in group_order_ids_by(folder, "aisle_id").items():
        in_aisle = rows.order_id.isin(order_ids)
        coefficients = fit_logistic_regression(features[in_aisle], rows.tip[in_aisle])
        state_probabilities = predict_probabilities(
            [(0, 0), (0, 1), (1, 0), (1, 1)], coefficients
        )
        expected[aisle] = pytest.approx(
            (in_aisle.sum(), *state_probabilities), abs=1e-9
        )
    assert {
        row[0]: row[1:] for row in models.aisle_ar_models(spark, folder).collect()
    } == expected


def test_next_day_classifier(spark, folder, job_log):
    sql = f"""WITH {ORDERS_WITH_TIPS_CTES}
        SELECT order_date::DATE AS d, 100 * avg(tip) AS y FROM tipped
        GROUP BY d HAVING count(*) >= 10 ORDER BY d"""
    y = run_sql(folder, sql).to_pandas().dropna().set_index("d").y
    detrended = y - y.rolling(7, center=True).mean()
    seasonal_means = detrended.groupby(np.arange(len(y)) % 7).mean()
    residuals = (detrended - np.resize(seasonal_means - seasonal_means.mean(), len(y)))[
        3:-3
    ]
    features = pd.concat([residuals.shift(lag) for lag in (1, 2, 3)], axis=1)[3:-1]
    targets = (y[3:-3].shift(-1) > y[3:-3].mean())[3:-1]
    train_size = len(targets) * 4 // 5
    coefficients = fit_logistic_regression(
        features[:train_size], targets[:train_size], penalise_intercept=False
    )

    result = (
        seasonality.next_day_classifier(spark, folder)
        .toPandas()
        .sort_values("order_day")
    )
    assert dict(zip(result.order_day, result.target)) == targets[train_size:].to_dict()
    np.testing.assert_allclose(
        result.probability, predict_probabilities(features[train_size:], coefficients)
    )
    assert (
        f"accuracy={np.mean(result.target == (result.probability > 0.5))}"
        in job_log.text
    )
