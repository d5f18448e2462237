"""Test the held-out accuracy and publishing of hourly per-cell forecasts."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from footcast.operators.cells import get_latest_non_null_counts
from footcast.period import Period
from footcast.plans import hourly_forecasts
from footcast.plans.grid_sql import ACTUALS, CELL, WAREHOUSE, grid
from footcast.plans.scope import ReportScope
from footcast.sources.warehouse import Warehouse
from tests.forecasting import (
    to_pandas,
    collect_predictions,
    write_with_later_counts_tripled,
)
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    day,
    collect_sorted_rows,
    run_sql,
    write_warehouse,
)


@pytest.mark.parametrize("tables", ["sample", "patterned"])
def test_hourly_forecast_beats_mean_baseline_without_validation_leakage(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    result = hourly_forecasts.hourly_cell_forecast(spark, data_dir)
    actuals_sql = f"WITH {ACTUALS} SELECT {CELL}, num_tracking FROM actuals WHERE num_tracking IS NOT NULL"
    validation_sql = (
        f"{actuals_sql} AND calendar_dt BETWEEN '2022-03-15' AND '2022-03-30'"
    )
    assert_matches_sql(result.drop("prediction"), data_dir, validation_sql)
    pdf = to_pandas(result)
    train_mean = to_pandas(
        run_sql(data_dir, f"{actuals_sql} AND calendar_dt < '2022-03-15'")
    ).num_tracking.mean()
    assert (pdf.num_tracking - pdf.prediction).abs().mean() <= 0.9 * (
        pdf.num_tracking - train_mean
    ).abs().mean()

    perturbed_dir = write_with_later_counts_tripled(
        data_dir, tmp_path, "trackings", 0, 5, day("2022-03-15")
    )
    perturbed_result = hourly_forecasts.hourly_cell_forecast(spark, perturbed_dir)
    np.testing.assert_allclose(
        collect_predictions(perturbed_result, "prediction"),
        collect_predictions(result, "prediction"),
        rtol=1e-6,
    )


@pytest.mark.parametrize("history", [[], [0, 0], [4, 4]], ids=["none", "zeros", "flat"])
def test_unseen_pois_groups_and_hours_fall_back_to_global_level(
    spark, tmp_path, history
):
    timestamp = pd.Timestamp("2022-04-01")
    tracking_rows = [
        (day("2022-03-01"), 8 + n, 1, 6, 1, count, timestamp)
        for n, count in enumerate(history)
    ]
    tracking_rows += [
        (day("2022-03-15"), 8, 1, 6, 1, 9, timestamp),
        (day("2022-03-30"), 23, 2, 7, 99, 9, timestamp),
    ]
    result = hourly_forecasts.hourly_cell_forecast(
        spark, write_warehouse(tmp_path, trackings=tracking_rows)
    )
    assert to_pandas(result).prediction.tolist() == pytest.approx(
        [max(history, default=0)] * 2
    )


def test_publish_covers_all_open_cells_and_overwrites_only_target_model(
    spark, awkward, out
):
    validation_count = hourly_forecasts.hourly_cell_forecast(
        spark, awkward, output_dir=out
    ).count()
    options = {"providers": [6], "output_dir": out}
    hourly_forecasts.forecast_horizon_publish(spark, awkward, **options)
    horizon = Period.parse("2023-01-01..2023-07-10")
    summary_df = hourly_forecasts.forecast_horizon_publish(
        spark, awkward, horizon=horizon, **options
    )

    stored_df = Warehouse(spark, out)["predictions"]
    published_df = stored_df.where("model_name = 'production'")
    open_cells_sql = f"WITH {WAREHOUSE} SELECT {CELL} FROM {grid('2023-01-01', '2023-07-10')} WHERE is_open = 1"
    assert_matches_sql(
        published_df.drop("model_name", "prediction"), awkward, open_cells_sql
    )
    assert (
        stored_df.count() - validation_count
        == to_pandas(summary_df).num_cells.sum()
        == published_df.where("prediction > 0").count()
    )
    # After the distribution shift, counts for group 3 are about four times those of the other groups.
    totals_by_group = (
        to_pandas(summary_df).groupby("target_group_id").total_prediction.sum()
    )
    assert 3 < totals_by_group[3] / totals_by_group[1] < 5


def test_saved_model_publishes_same_forecast_without_retraining(
    spark, awkward, out, monkeypatch
):
    horizon = Period.parse("2023-01-01..2023-01-10")
    publish = partial(
        hourly_forecasts.forecast_horizon_publish, spark, awkward, horizon=horizon
    )
    expected = publish(output_dir=out).toArrow()
    monkeypatch.delattr(hourly_forecasts.HourlyForecaster, "fit")
    assert_same_table(publish(model_dir=out).toArrow(), expected)


def test_large_grid_uses_more_partitions_and_matches_per_cell_predictions(
    spark, awkward, monkeypatch
):
    warehouse = Warehouse(spark, awkward)
    horizon = Period.parse("2023-01-01..2023-01-10")
    model = hourly_forecasts.HourlyForecaster.fit(
        get_latest_non_null_counts(warehouse["trackings"]), seed=1
    )
    pois_df = ReportScope(warehouse, horizon, None).scheduled_pois()
    monkeypatch.setattr("footcast.runtime.MAX_ROWS_PER_TASK", 2)
    monkeypatch.setattr("footcast.runtime.parallelism", lambda _: 1)
    grid_df = model.predict_grid(pois_df, warehouse["target_groups"], horizon)
    assert grid_df.rdd.getNumPartitions() == 5 * pois_df.count()
    assert (
        collect_sorted_rows(grid_df)
        == collect_sorted_rows(model.predict(grid_df.drop("prediction"), horizon))
        != []
    )


def test_rejects_path_traversal_in_model_name(spark, awkward, out):
    with pytest.raises(ValueError, match="model name"):
        hourly_forecasts.hourly_cell_forecast(
            spark, awkward, model_name="../other", output_dir=out
        )
