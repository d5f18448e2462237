"""Test the integrity of published model tables and their evaluation in reports."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from footcast import defaults
from footcast.models.hourly import HourlyForecaster
from footcast.operators.cells import get_latest_non_null_counts
from footcast.period import Period
from footcast.plans import reports, reports_sql
from footcast.plans.extracts_sql import comparison
from footcast.plans.grid_sql import CELL, WAREHOUSE
from footcast.plans.holiday_forecasts import store_forecast_publish
from footcast.plans.hourly_forecasts import (
    forecast_horizon_publish,
    published_model_comparison,
)
from footcast.sources.model_table import publish_model
from footcast.sources.warehouse import SCHEMAS, Warehouse
from tests.forecasting import to_pandas, collect_predictions
from tests.support import (
    assert_matches_sql,
    day,
    days,
    collect_sorted_rows,
    read_table_rows,
    write_warehouse,
)


def read_all_tables(data_dir):
    return {name: read_table_rows(data_dir, name) for name in SCHEMAS}


def test_failed_or_empty_publish_preserves_existing_table(spark, out):
    for model_name, num_rows in (("a", 9), ("b", 2), ("a", 3)):
        publish_model(spark.range(num_rows), out, model_name)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_model(
            spark.range(9, numPartitions=3).select(expr("1 div (8 - id) AS id")),
            out,
            "a",
        )
    for empty_df in (
        spark.range(0),
        spark.range(9).repartition(2).where("hash(id) = 0").distinct(),
    ):
        with pytest.raises(ValueError, match="no predictions"):
            publish_model(empty_df, out, "a")
    assert collect_sorted_rows(
        spark.read.parquet(out).groupBy("model_name").count()
    ) == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("job", [forecast_horizon_publish, store_forecast_publish])
def test_future_dated_row_does_not_truncate_horizon(spark, awkward, tmp_path, job):
    tables = read_all_tables(awkward)
    future_date = day("2024-01-05")
    tables["trackings"].append((future_date, 8, 1, 6, 1, None, datetime(2024, 1, 6)))
    tables["daily_customers"].append((1, 6, future_date, None))
    horizon = Period.parse("2023-12-20..2023-12-31")
    published_df = job(spark, write_warehouse(tmp_path, **tables), horizon=horizon)
    assert published_df.count() == job(spark, awkward, horizon=horizon).count() > 0
    with pytest.raises(ValueError, match="holds no day"):
        job(spark, awkward, horizon=Period(horizon.last, horizon.first))


def test_always_open_store_forecast_captures_sunday_and_regional_holiday_effects(
    spark, tmp_path
):
    holidays = [
        date for date in days("2021-01-01", "2023-12-31") if date.toordinal() % 38 == 0
    ]
    customers = [
        (date, 40 if date.weekday() == 6 or date in holidays else 100)
        for date in days("2021-01-01", "2022-12-30")
    ]
    data_dir = write_warehouse(
        tmp_path,
        daily_customers=[(1, 6, *row) for row in customers],
        poi_mapping=[(1, 6, 0, None, None, None, None, "N", "AA")],
        opening_hours=[(1, 6, weekday, [8]) for weekday in range(7)],
        public_holidays=[(date, "AA", None, "Feast") for date in holidays],
    )
    for _, _, date, is_closed, prediction in collect_sorted_rows(
        store_forecast_publish(spark, data_dir).drop("model_name")
    ):
        assert not is_closed and prediction == pytest.approx(
            40 if date.weekday() == 6 or date in holidays else 100, abs=10
        )


def test_refit_changes_only_output_layer(spark, patterned):
    counts_df = get_latest_non_null_counts(Warehouse(spark, patterned)["trackings"])
    base_model = HourlyForecaster.fit(
        counts_df.where(col("calendar_dt") < defaults.SHIFT_DATE), seed=1
    )
    refitted_model = base_model.refit(counts_df, defaults.AFTER_SHIFT)
    assert refitted_model.profile is base_model.profile
    assert collect_sorted_rows(
        refitted_model.pois.drop("own_group_factor")
    ) == collect_sorted_rows(base_model.pois.drop("own_group_factor"))

    summer = Period.parse("2022-06-01..2022-08-31")
    base_pdf, refitted_pdf = (
        to_pandas(model.predict(counts_df.where(summer.holds()), summer))
        for model in (base_model, refitted_model)
    )
    assert (refitted_pdf.prediction - refitted_pdf.num_tracking).abs().mean() < 0.2 * (
        base_pdf.prediction - base_pdf.num_tracking
    ).abs().mean()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_challenger_is_evaluated_from_published_table(
    spark, request, tables, tmp_path, out
):
    data_dir = request.getfixturevalue(tables)
    result = published_model_comparison(spark, data_dir, output_dir=out)
    published_df = Warehouse(spark, out)["predictions"].where(
        "prediction >= 0 AND prediction < double('inf')"
    )
    assert_matches_sql(
        published_df.drop("model_name", "prediction"),
        data_dir,
        f"SELECT DISTINCT {CELL} FROM predictions",
    )

    input_tables = read_all_tables(data_dir)
    baseline_rows = [row for row in input_tables["predictions"] if row[0] == "baseline"]
    input_tables["predictions"] = [
        *baseline_rows,
        *(
            ("evaluation", *row)
            for row in collect_sorted_rows(published_df.drop("model_name"))
        ),
    ]
    reference_dir = write_warehouse(tmp_path / "in place", **input_tables)
    sql = f"""
    WITH {WAREHOUSE} FROM ({reports_sql.WEEKLY_MODEL_COMPARISON}) JOIN (
        SELECT strftime(calendar_dt, '%Y%W') AS year_week, count(*) AS num_cells, count(num_tracking) AS scored_cells,
               avg(abs(prediction_baseline - num_tracking)) AS mae_baseline,
               avg(abs(prediction_evaluation - num_tracking)) AS mae_evaluation
        FROM ({comparison("2022-01-01", "2023-12-31")}) WHERE target_group_id <> 41 GROUP BY ALL
    ) USING (year_week)"""
    assert_matches_sql(result, reference_dir, sql)
    weekly_df = reports.weekly_model_comparison(
        spark, data_dir, evaluation="challenger", published_dir=out
    )
    assert_matches_sql(weekly_df, reference_dir, reports_sql.WEEKLY_MODEL_COMPARISON)


def test_counts_after_refit_period_do_not_affect_challenger(spark, sample, tmp_path):
    tables = read_all_tables(sample)
    tables["trackings"] = [
        row for row in tables["trackings"] if row[0] <= defaults.AFTER_SHIFT.last
    ]
    predictions = []
    for name, data_dir in (
        ("all", sample),
        ("cut", write_warehouse(tmp_path / "tables", **tables)),
    ):
        published_model_comparison(spark, data_dir, output_dir=str(tmp_path / name))
        predictions.append(
            collect_predictions(
                Warehouse(spark, tmp_path / name)["predictions"], "prediction"
            )
        )
    np.testing.assert_allclose(*predictions)
