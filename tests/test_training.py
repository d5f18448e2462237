"""Tests for network training and scoring against row-level reference calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from footcast.functions.seasons import SEASONS
from footcast.models import training, training_set
from footcast.models.network import Network
from footcast.plans import forecasts
from tests.forecasting import HIDDEN_WEIGHTS, OUTPUT_WEIGHTS, labelled, mse, to_pandas
from tests.support import collect_sorted_rows, run_sql, stopping_at


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random([3, 4, 3, 2], seed=2)
    data = training_set.Examples(
        rng.normal(size=(20, 3)),
        rng.normal(size=(20, 2)),
        rng.random(20),
        rng.random(20),
    )

    def compute_loss(delta):
        return training.error_and_gradient(
            network.with_weights(network.weights + delta), data
        )[0]

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    np.testing.assert_allclose(
        training.error_and_gradient(network, data)[1], numerical_gradient, atol=1e-7
    )
    retrained, _ = training.train(network, data, epochs=5, rate=0.1, frozen_layers=2)
    assert [
        np.array_equal(*pair) for pair in zip(network.layers, retrained.layers)
    ] == [True, True, False]


def test_distributed_training_matches_in_memory_training(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id % 50 AS x", "id % 7 AS y", "sin(id % 50 / 9) + id % 7 + id % 3 AS label"
    )
    aggregated_df = training_set.aggregate_examples(df, ["x", "y"])
    local_data = training_set.training_set(aggregated_df, ["x", "y"])
    monkeypatch.setattr(training_set, "MAX_IN_MEMORY_VALUES", 100)
    distributed_data = training_set.training_set(
        aggregated_df.repartition(3), ["x", "y"]
    )
    assert isinstance(distributed_data, training_set.DistributedExamples)

    (local_network, local_losses), (distributed_network, distributed_losses) = (
        training.fit(data, [4], 4, seed=1) for data in (local_data, distributed_data)
    )
    np.testing.assert_allclose(
        distributed_network.weights, local_network.weights, rtol=1e-7
    )
    row_level_mse = (
        local_network.score(df, ["x", "y"], "guess")
        .agg(avg((col("guess") - col("label")) ** 2))
        .first()[0]
    )
    assert distributed_losses == pytest.approx(local_losses) and local_losses[
        -1
    ] == pytest.approx(row_level_mse)


@pytest.mark.parametrize("max_inlined", [0, 1000])
def test_scoring_matches_forward_pass_with_and_without_inlined_weights(
    spark, monkeypatch, max_inlined
):
    monkeypatch.setattr("footcast.models.network.MAX_INLINED_WEIGHTS", max_inlined)
    network = Network.random([2, 5, 4, 3], seed=4)
    scored_rows = collect_sorted_rows(
        network.score_all(
            spark.range(40).selectExpr("id / 9 AS x", "cos(id) AS y"), ["x", "y"], "z"
        )
    )
    expected = network.activations(np.array([row[:2] for row in scored_rows]))[-1]
    np.testing.assert_allclose([row[2] for row in scored_rows], expected, rtol=1e-12)


@pytest.mark.parametrize("units", [5, 40])
def test_null_feature_scores_nan_regardless_of_network_size(spark, units):
    df = spark.range(2).selectExpr("id", "nullif(id, 0) AS x")
    null_row, complete_row = collect_sorted_rows(
        Network.random([2, units, 1], seed=4).score(df, ["id", "x"], "z")
    )
    assert np.isnan(null_row[2]) and np.isfinite(complete_row[2])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_training_curve_matches_reference_adam_on_unaggregated_rows(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    examples_pdf = to_pandas(run_sql(data_dir, f"FROM {labelled()}"))
    x = examples_pdf[SEASONS].to_numpy()
    y = examples_pdf.label.to_numpy()
    is_train = (examples_pdf.dataset == "train").to_numpy()
    weights = np.concatenate([HIDDEN_WEIGHTS.ravel(), [0.1] * 5, OUTPUT_WEIGHTS, [1]])
    first_moment, second_moment, expected = 0, 0, []
    for epoch in range(101):
        hidden = np.maximum(0, x @ weights[:20].reshape(4, 5) + weights[20:25])
        errors = hidden @ weights[25:30] + weights[30] - y
        expected.append((epoch, mse(errors[is_train], 0), mse(errors[~is_train], 0)))
        output_grad = 2 * errors * is_train / is_train.sum()
        hidden_grad = np.outer(output_grad, weights[25:30]) * (hidden > 0)
        gradient = np.concatenate(
            [
                (x.T @ hidden_grad).ravel(),
                hidden_grad.sum(axis=0),
                output_grad @ hidden,
                [output_grad.sum()],
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * first_moment
            / (1 - 0.9 ** (epoch + 1))
            / (np.sqrt(second_moment / (1 - 0.999 ** (epoch + 1))) + 1e-7)
        )
    np.testing.assert_allclose(
        collect_sorted_rows(forecasts.forecaster_training_curve(spark, data_dir)),
        expected,
        rtol=1e-8,
    )


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, sample, out, monkeypatch
):
    expected_curve = collect_sorted_rows(
        forecasts.forecaster_training_curve(spark, sample)
    )
    with stopping_at(training.Adam, "step", lambda state, *_: state.epoch == 47):
        forecasts.forecaster_training_curve(spark, sample, output_dir=out)

    epochs_run, original_step = [], training.Adam.step
    monkeypatch.setattr(
        training.Adam,
        "step",
        lambda state, *args: epochs_run.append(state.epoch)
        or original_step(state, *args),
    )
    np.testing.assert_allclose(
        collect_sorted_rows(
            forecasts.forecaster_training_curve(spark, sample, output_dir=out)
        ),
        expected_curve,
    )
    np.testing.assert_allclose(
        collect_sorted_rows(
            forecasts.forecaster_training_curve(spark, sample, output_dir=out)
        ),
        expected_curve,
    )
    assert epochs_run == list(range(40, 100))


def test_empty_input_returns_training_curve_with_null_losses(spark, empty):
    assert collect_sorted_rows(forecasts.forecaster_training_curve(spark, empty)) == [
        (epoch, None, None) for epoch in range(101)
    ]
