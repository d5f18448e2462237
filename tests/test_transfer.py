"""Tests for refitting a network after a distribution shift and comparing refit strategies."""

import numpy as np
import pytest

from footcast.functions.seasons import SEASONS
from footcast.keys import POI_KEY
from footcast.models import training, training_set
from footcast.models.group_series import restate_labels, compute_share_ratios
from footcast.models.network import Network
from footcast.plans import transfer
from footcast.plans.grid_sql import ACTUALS
from footcast.plans.seasons_sql import four_seasons
from footcast.sources.storage import Storage
from tests.forecasting import (
    HIDDEN_WEIGHTS,
    OUTPUT_WEIGHTS,
    mse,
    to_pandas,
    collect_predictions,
    write_with_later_counts_tripled,
)
from tests.support import assert_matches_sql, day, collect_sorted_rows, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_refitted_output_layers_match_regularized_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    WITH {ACTUALS} FROM actuals JOIN {four_seasons("SELECT DISTINCT calendar_dt FROM trackings")} USING (calendar_dt)
    WHERE num_tracking IS NOT NULL AND calendar_dt BETWEEN '2022-04-21' AND '2022-05-29'"""
    poi_groups = list(to_pandas(run_sql(data_dir, sql)).groupby(POI_KEY))
    layers = collect_sorted_rows(transfer.last_layer_refit(spark, data_dir))
    for (*key, count, bias, weights), (poi_key, poi_pdf) in zip(
        layers, poi_groups, strict=True
    ):
        design_matrix = np.column_stack(
            [
                np.maximum(0, poi_pdf[SEASONS].to_numpy() @ HIDDEN_WEIGHTS + 0.1),
                np.ones(len(poi_pdf)),
            ]
        )
        expected = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(5, 6)]),
            np.append(poi_pdf.num_tracking, OUTPUT_WEIGHTS),
        )[0]
        assert (*key, count) == (*poi_key, len(poi_pdf))
        np.testing.assert_allclose([*weights, bias], expected, rtol=1e-8)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_refit_learns_new_group_shares_and_preserves_seasonality(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    result_df = transfer.transfer_refit(spark, data_dir, output_dir=out)
    labels_sql = f"""
    WITH {ACTUALS}
    SELECT calendar_dt, target_group_id, coalesce(sum(num_tracking), 0) / any_value(pois) AS label
    FROM (SELECT target_group_id, DATE '2021-01-01' + unnest(range(1095))::INT AS calendar_dt FROM target_groups)
    LEFT JOIN actuals USING (calendar_dt, target_group_id)
    LEFT JOIN (SELECT calendar_dt, count(DISTINCT (poi_id, provider_id)) AS pois FROM trackings GROUP BY 1)
        USING (calendar_dt)
    GROUP BY 1, 2"""
    assert_matches_sql(
        result_df.select("calendar_dt", "target_group_id", "label"),
        data_dir,
        labels_sql,
    )

    result_pdf = to_pandas(result_df)
    history_pdf = result_pdf[result_pdf.calendar_dt < "2022-04-21"].dropna()
    group_means = history_pdf.groupby("target_group_id").label.transform("mean")
    assert mse(history_pdf.label, history_pdf.prediction_base) < mse(
        history_pdf.label, group_means
    )
    refit_pdf = result_pdf[result_pdf.calendar_dt.between("2022-04-21", "2022-05-29")]
    group_totals = refit_pdf.groupby("target_group_id").sum(numeric_only=True)
    shares = 100 * group_totals / group_totals.sum()
    assert (shares.label - shares.prediction_transfer).abs().max() <= 0.5
    daily_totals = (
        result_pdf[result_pdf.calendar_dt >= "2023-01-01"].groupby("calendar_dt").sum()
    )
    assert daily_totals.prediction_base.corr(daily_totals.prediction_transfer) >= 0.9
    assert (
        0.5
        <= daily_totals.prediction_transfer.std() / daily_totals.prediction_base.std()
        <= 2
    )

    base_network, refitted_network = (
        Network.load(Storage(spark), out, name) for name in ("base", "transfer")
    )
    assert [
        np.array_equal(*pair)
        for pair in zip(base_network.layers, refitted_network.layers)
    ] == [True, False]
    saved_counts_df = (
        spark.read.parquet(f"{out}/daily_predictions").groupBy("model_name").count()
    )
    assert collect_sorted_rows(saved_counts_df) == [
        ("base", len(result_pdf)),
        ("transfer", len(result_pdf)),
    ]


def test_counts_after_refit_period_do_not_leak_into_either_network(
    spark, sample, tmp_path
):
    modified_data_dir = write_with_later_counts_tripled(
        sample, tmp_path, "trackings", 0, 5, day("2022-05-30")
    )
    results = (
        transfer.transfer_refit(spark, data_dir)
        for data_dir in (sample, modified_data_dir)
    )
    np.testing.assert_allclose(
        *(
            collect_predictions(df, "prediction_base", "prediction_transfer")
            for df in results
        )
    )


@pytest.mark.parametrize("tables", ["sample", "patterned"])
def test_depth_search_recommends_best_depth_that_preserves_seasonality(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    depths = to_pandas(transfer.transfer_depth_search(spark, data_dir))
    assert depths.layers_retrained.tolist() == [0, 1, 2, 3, 4]
    assert (
        depths.seasonality_corr[0] == pytest.approx(1)
        and (depths.refit_mse[1:] < depths.refit_mse[0]).all()
    )
    (best,) = depths[depths.is_recommended].itertuples()
    assert (
        best.keeps_seasonality
        and best.holdout_mse == depths[depths.keeps_seasonality].holdout_mse.min()
    )
    assert best.share_distance < depths.share_distance[0]


def test_all_remedies_adapt_to_new_shares_but_new_data_only_loses_seasonality(
    spark, patterned
):
    remedies = to_pandas(transfer.shift_remedy_comparison(spark, patterned)).set_index(
        "remedy"
    )
    assert remedies.share_distance["none"] == pytest.approx(30, abs=1)
    assert (
        remedies.share_distance.drop("none") < remedies.share_distance["none"]
    ).all()
    assert (remedies.share_distance.drop(["none", "new_data_only"]) < 1).all()
    assert remedies.index[~remedies.keeps_seasonality].tolist() == ["new_data_only"]
    (best,) = remedies[remedies.is_recommended].itertuples()
    assert (
        best.holdout_mse
        == remedies[remedies.keeps_seasonality].holdout_mse.min()
        < remedies.holdout_mse["none"]
    )


def test_restate_labels_applies_new_shares_and_preserves_totals():
    def make_examples(*labels):
        return training_set.Examples(
            np.zeros((2, 1)), np.array(labels, float), np.ones(2), np.zeros(2)
        )

    pre_shift = make_examples([30, 10, 0], [0, 0, 0])
    post_shift = make_examples([1, 3, 0], [3, 1, 0])
    share_ratios = compute_share_ratios(pre_shift, post_shift)
    np.testing.assert_allclose(share_ratios, [2 / 3, 2, 1])
    np.testing.assert_allclose(
        restate_labels(share_ratios, pre_shift).labels, [[20, 20, 0], [0, 0, 0]]
    )


@pytest.mark.parametrize("noise", [0, 3])
def test_refit_outperforms_rescaling_on_cross_group_shift_without_overfitting(noise):
    def make_examples(inputs, labels):
        return training_set.Examples(
            inputs, labels, np.ones(len(inputs)), np.zeros(len(inputs))
        )

    # Group 1 is linear in the input and group 2 is constant. The shift reassigns half of group 1 to group 2.
    base_network = Network.from_lists([[[1.0], [0.0]], [[10.0, 0.0], [2.0, 5.0]]])
    rng = np.random.default_rng(0)
    inputs = np.linspace(0, 1, 300)[:, None]
    pre_shift = base_network.activations(inputs)[-1]
    post_shift = (
        pre_shift * [0.5, 2] + rng.normal(0, noise, pre_shift.shape)
        if noise
        else pre_shift @ [[0.5, 0.5], [0, 1]]
    )
    splits = [slice(0, 26), slice(26, 39), slice(0, 39), slice(39, 300)]
    train_data, validation_data, refit_data, test_data = (
        make_examples(inputs[split], post_shift[split]) for split in splits
    )
    best_strength = training.select_regularization_strength(
        base_network, train_data, validation_data, make_examples(inputs, pre_shift)
    )
    refitted_loss, rescaled_loss = (
        training.error_and_gradient(
            training.refit_output_layer(base_network, refit_data, strength), test_data
        )[0]
        for strength in (best_strength, 1e9)
    )
    assert refitted_loss < (1.05 if noise else 0.01) * rescaled_loss
