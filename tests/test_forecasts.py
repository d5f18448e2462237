"""Test the daily forecasters' accuracy on held-out days and their training data."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from footcast.keys import POI_KEY
from footcast.period import Period
from footcast.plans import (
    forecasts,
    holiday_forecasts,
    hourly_forecasts,
    training_data,
    transfer,
)
from footcast.plans.holidays_sql import SERIES
from tests.forecasting import (
    TEST_LABELS_SQL,
    labelled,
    mse,
    to_pandas,
    collect_predictions,
    write_with_later_counts_tripled,
)
from tests.support import (
    assert_matches_sql,
    day,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    write_warehouse,
)


@pytest.fixture(scope="module")
def other_test_labels(sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("daily")
    return write_with_later_counts_tripled(
        sample, output_dir, "daily_customers", 2, 3, day("2022-03-01")
    )


def test_seasonal_forecast_beats_constant_baseline_and_can_be_rescored(
    spark, sample, other_test_labels, out
):
    result = forecasts.seasonal_forecast(spark, sample, output_dir=out)
    assert_matches_sql(result.drop("prediction"), sample, TEST_LABELS_SQL)
    pdf = to_pandas(result)
    assert mse(pdf.label, pdf.prediction) <= 0.7 * mse(pdf.label, 1)
    losses = json.loads(Path(out, "training_loss.json").read_text())
    assert len(losses) == 101 and losses["100"] < losses["0"]

    rescored_pdf = pdf.merge(
        to_pandas(
            forecasts.score_forecaster(spark, sample, model_dir=out).drop("prediction")
        )
    )
    np.testing.assert_allclose(rescored_pdf.score, pdf.prediction)
    perturbed_result = forecasts.seasonal_forecast(spark, other_test_labels)
    np.testing.assert_allclose(
        collect_predictions(perturbed_result, "prediction"),
        collect_predictions(result, "prediction"),
    )


def test_seasonal_forecast_learns_seasonality_despite_anomalous_rows(spark, patterned):
    result = forecasts.seasonal_forecast(spark, patterned)
    assert_matches_sql(result.drop("prediction"), patterned, TEST_LABELS_SQL)
    pdf = to_pandas(result)
    assert mse(pdf.label, pdf.prediction) <= 0.05 * mse(pdf.label, 1)
    assert (pdf.groupby("calendar_dt").prediction.nunique() == 1).all()


def test_seasonal_forecast_error_approaches_noise_floor(spark, tmp_path):
    dates = pd.date_range("2020-01-01", "2022-12-30").date
    phase = (
        2 * np.pi * np.array([(date.toordinal() + 230) % 365 for date in dates]) / 365
    )
    counts = (
        3000
        + 1000 * np.cos(2 * phase)
        + 500 * np.cos(phase)
        + np.random.default_rng(1).normal(0, 200, len(dates))
    )
    data_dir = write_warehouse(
        tmp_path, daily_customers=[(1, 6, d, int(n)) for d, n in zip(dates, counts)]
    )
    pdf = to_pandas(forecasts.store_seasonal_forecasts(spark, data_dir))
    assert len(pdf) == 375 and mse(pdf.customers, pdf.prediction) ** 0.5 < 1.5 * 200


def test_store_forecasts_use_per_store_history(spark, sample, other_test_labels):
    result = forecasts.store_seasonal_forecasts(spark, sample)
    pdf = to_pandas(result).merge(to_pandas(run_sql(sample, TEST_LABELS_SQL)))
    assert len(pdf) == result.count() > 0
    for _, store_pdf in pdf.groupby(POI_KEY):
        assert mse(store_pdf.customers, store_pdf.prediction) < mse(
            store_pdf.customers, store_pdf.customers / store_pdf.label
        )
    perturbed_result = forecasts.store_seasonal_forecasts(spark, other_test_labels)
    assert np.array_equal(
        collect_predictions(perturbed_result, "prediction"),
        collect_predictions(result, "prediction"),
    )


def test_store_forecasts_skip_stores_with_short_history(spark, awkward):
    sql = f"""
    SELECT poi_id, provider_id, calendar_dt, customers FROM {labelled()}
    QUALIFY count(*) FILTER (dataset = 'train') OVER (PARTITION BY poi_id, provider_id) >= 365 AND dataset = 'test'"""
    assert_matches_sql(
        forecasts.store_seasonal_forecasts(spark, awkward).drop("prediction"),
        awkward,
        sql,
    )


def test_holiday_forecast_beats_monthly_mean_baseline(spark, sample, other_test_labels):
    result = holiday_forecasts.holiday_forecast(spark, sample)
    pdf = to_pandas(result)
    train_pdf = to_pandas(run_sql(sample, f"FROM {labelled()} WHERE dataset = 'train'"))
    monthly_means = pdf.calendar_dt.dt.month.map(
        train_pdf.groupby(train_pdf.calendar_dt.dt.month).label.mean()
    )
    assert mse(pdf.label, pdf.prediction) <= 0.9 * mse(pdf.label, monthly_means)
    perturbed_result = holiday_forecasts.holiday_forecast(spark, other_test_labels)
    np.testing.assert_allclose(
        collect_predictions(perturbed_result, "prediction"),
        collect_predictions(result, "prediction"),
        rtol=1e-6,
    )


def test_holiday_forecast_covers_mapped_stores_even_without_closures(spark, awkward):
    result = holiday_forecasts.holiday_forecast(spark, awkward)
    mapped_stores_sql = (
        f"FROM ({TEST_LABELS_SQL}) SEMI JOIN poi_mapping USING (poi_id, provider_id)"
    )
    assert_matches_sql(result.drop("prediction"), awkward, mapped_stores_sql)
    assert np.isfinite(to_pandas(result).prediction).all()


def test_published_store_forecast_beats_mean_baseline_on_held_out_year(
    spark, sample, tmp_path, out
):
    tables = {
        name: read_table_rows(sample, name)
        for name in ("daily_customers", "opening_hours", "special_opening_hours")
    }
    tables["daily_customers"] = [
        row for row in tables["daily_customers"] if row[2].year < 2022
    ]
    horizon = Period.parse("2022-01-01..2022-12-30")
    publish = partial(
        holiday_forecasts.store_forecast_publish, horizon=horizon, output_dir=out
    )
    forecast_pdf = to_pandas(
        publish(spark, write_warehouse(tmp_path / "history", **tables))
    )

    actuals_pdf = to_pandas(
        run_sql(sample, "SELECT DISTINCT * FROM daily_customers WHERE customers > 0")
    )
    store_means_pdf = (
        actuals_pdf[actuals_pdf.calendar_dt < "2022"]
        .groupby(POI_KEY, as_index=False)
        .agg(level=("customers", "mean"))
    )
    pdf = forecast_pdf.merge(actuals_pdf).merge(store_means_pdf)
    assert (
        len(forecast_pdf) == 364 * len(store_means_pdf)
        and (forecast_pdf.prediction[forecast_pdf.is_closed] == 0).all()
    )
    assert mse(pdf.customers, pdf.prediction) <= 0.5 * mse(pdf.customers, pdf.level)
    assert spark.read.parquet(f"{out}/store_predictions").count() == len(forecast_pdf)


def test_published_forecast_covers_all_stores_with_customers(spark, awkward):
    forecast_df = holiday_forecasts.store_forecast_publish(
        spark, awkward, horizon=Period.parse("2022-04-01..2022-04-10")
    )
    sql = """
    SELECT poi_id, provider_id, DATE '2022-04-01' + unnest(range(10))::INT AS calendar_dt
    FROM (SELECT DISTINCT poi_id, provider_id FROM daily_customers WHERE customers > 0)"""
    assert_matches_sql(forecast_df.select(*POI_KEY, "calendar_dt"), awkward, sql)
    pdf = to_pandas(forecast_df)
    assert (
        np.isfinite(pdf.prediction).all()
        and ((pdf.prediction > 0) != pdf.is_closed).all()
    )


@pytest.mark.parametrize("tables", ["sample", "patterned"])
def test_prior_search_reports_row_level_mse(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metrics_by_prior = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(forecasts.season_prior_search(spark, data_dir))
    }
    pdf = to_pandas(forecasts.seasonal_forecast(spark, data_dir, epochs=300))
    assert metrics_by_prior[4, 2][1] == pytest.approx(mse(pdf.label, pdf.prediction))
    (best_mse,) = [
        test_mse for _, test_mse, is_best in metrics_by_prior.values() if is_best
    ]
    # Two seasons underfit a series with two peaks per year.
    assert (
        best_mse
        == min(test_mse for _, test_mse, _ in metrics_by_prior.values())
        < 0.9 * metrics_by_prior[2, 3][1]
    )


@pytest.mark.parametrize("tables", ["sample", "patterned"])
def test_both_networks_fit_short_history(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = forecasts.short_history_forecast(spark, data_dir)
    is_train = "calendar_dt BETWEEN '2020-01-01' AND '2020-10-31'"
    sql = f"""
    SELECT poi_id, provider_id, calendar_dt, if({is_train}, 'train', 'test') AS dataset, label FROM {labelled(is_train)}
    WHERE {is_train} OR (calendar_dt > '2020-10-31' AND month(calendar_dt) >= 11)"""
    assert_matches_sql(
        result.drop("prediction_components", "prediction_seasonal"), data_dir, sql
    )
    train_pdf = to_pandas(result).query("dataset == 'train'")
    for column in ("prediction_components", "prediction_seasonal"):
        assert mse(train_pdf.label, train_pdf[column]) <= 0.9 * mse(train_pdf.label, 1)


def test_shuffle_batches_applies_bounded_shuffle_to_train_days_only(
    spark, awkward, tmp_path
):
    result = training_data.shuffle_batches(spark, awkward)
    sql = f"""
    WITH {SERIES}
    SELECT poi_id, provider_id, calendar_dt, customers, dataset,
           (row_number() OVER (PARTITION BY poi_id, provider_id, dataset ORDER BY calendar_dt) - 1)::INT AS date_rank
    FROM series WHERE customers IS NOT NULL"""
    assert_matches_sql(result.drop("position", "batch_no"), awkward, sql)
    for (_, _, dataset), pdf in to_pandas(result).groupby([*POI_KEY, "dataset"]):
        assert (
            sorted(pdf.position) == list(range(len(pdf)))
            and (pdf.batch_no == pdf.position // 10).all()
        )
        assert (pdf.position >= pdf.date_rank - 99).all()
        unmoved_fraction = (pdf.position == pdf.date_rank).mean()
        assert (
            unmoved_fraction == 1
            if dataset == "test"
            else unmoved_fraction < 0.5 or len(pdf) < 100
        )
    reordered_dir = write_warehouse(
        tmp_path, daily_customers=read_table_rows(awkward, "daily_customers")[::-1]
    )
    assert collect_sorted_rows(
        training_data.shuffle_batches(spark, reordered_dir)
    ) == collect_sorted_rows(result)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.seasonal_forecast,
        forecasts.store_seasonal_forecasts,
        holiday_forecasts.holiday_forecast,
        holiday_forecasts.store_forecast_publish,
        forecasts.short_history_forecast,
        training_data.shuffle_batches,
        transfer.transfer_refit,
        transfer.transfer_depth_search,
        transfer.shift_remedy_comparison,
        transfer.last_layer_refit,
        hourly_forecasts.forecast_horizon_publish,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()
