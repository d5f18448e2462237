"""Train networks with squared error loss and fine-tune them on new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from footcast.models.network import Network
from footcast.models.training_set import Examples, TrainingSet

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

_ROUNDING_DECIMALS = 7

# Ordered from strongest (effectively just rescaling) to weakest (close to ordinary least squares).
REGULARIZATION_STRENGTHS = tuple(10.0**-power for power in range(-1, 7))

# A less regularized refit must cut validation error by 10% and keep its total output's seasonality within these limits.
_ERROR_RATIO_THRESHOLD = 0.9
_MIN_TOTAL_CORR, _MAX_SWING_CHANGE = 0.95, 1.5


@dataclass(frozen=True, eq=False)
class Adam:
    """Adam optimizer state: the network, epoch count and gradient moment estimates."""

    network: Network
    epoch: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    @classmethod
    def from_json(cls, state: dict) -> Adam:
        moments = np.array(state["mean"]), np.array(state["square"])
        return cls(Network.from_lists(state["network"]), state["epoch"], *moments)

    def to_json(self) -> dict:
        moments = {
            "mean": np.asarray(self.mean).tolist(),
            "square": np.asarray(self.square).tolist(),
        }
        return {"network": self.network.to_lists(), "epoch": self.epoch, **moments}

    def step(self, gradient: np.ndarray, rate: float) -> Adam:
        epoch = self.epoch + 1
        mean = _MEAN_DECAY * self.mean + (1 - _MEAN_DECAY) * gradient
        mean_square = _SQUARE_DECAY * self.square + (1 - _SQUARE_DECAY) * gradient**2
        direction = (
            mean
            / (1 - _MEAN_DECAY**epoch)
            / (np.sqrt(mean_square / (1 - _SQUARE_DECAY**epoch)) + _EPSILON)
        )
        return Adam(
            self.network.with_weights(self.network.weights - rate * direction),
            epoch,
            mean,
            mean_square,
        )


def error_and_gradient(
    network: Network, data: TrainingSet
) -> tuple[float | None, np.ndarray]:
    """Return the mean squared error over all rows and outputs (None for empty data) and its gradient."""
    sums = data.sum(partial(_error_sums, network))
    return (
        (float(sums[1] / sums[0]), sums[2:] / sums[0]) if sums[0] else (None, sums[2:])
    )


def train(
    network: Network,
    data: TrainingSet,
    epochs: int,
    rate: float,
    frozen_layers: int = 0,
) -> tuple[Network, list[float | None]]:
    """Run full-batch Adam, decaying the learning rate to zero. Return the network and the loss before each epoch."""
    num_frozen_weights = sum(layer.size for layer in network.layers[:frozen_layers])
    optimizer, losses = Adam(network), []
    for epoch in range(epochs):
        loss, gradient = error_and_gradient(optimizer.network, data)
        gradient[:num_frozen_weights] = 0
        optimizer = optimizer.step(gradient, rate * min(1.0, 2 * (1 - epoch / epochs)))
        losses.append(loss)
    return optimizer.network, losses


def fit(
    data: TrainingSet,
    hidden_units: Sequence[int],
    epochs: int,
    seed: int,
    rate: float = 0.05,
) -> tuple[Network, list[float | None]]:
    """Train a new network and return it with the training loss at the start and after each epoch.

    Inputs and labels are standardised so that one learning rate works at any scale. The scaling is then folded
    into the first and last layers, so the returned network operates on unscaled values.
    """
    network = Network.random([data.shape[0], *hidden_units, data.shape[1]], seed)
    scaler = _StandardScaler.of(data)
    scaled_data = data.map(scaler.apply)
    network, losses = train(network, scaled_data, epochs, rate)
    losses.append(error_and_gradient(network, scaled_data)[0])
    return scaler.fold_into(network), [
        loss and loss * scaler.label_spread**2 for loss in losses
    ]


def refit_output_layer(
    network: Network, data: TrainingSet, reg_strength: float
) -> Network:
    """Refit the output layer on a few weeks of data after a distribution shift, keeping the hidden layers frozen.

    A few weeks are enough to estimate each output's level, but not its yearly seasonality. Each output is therefore
    rescaled to its new mean first, and the rescaled weights serve as the prior for a ridge regression.
    ``reg_strength`` is the L2 penalty per unit of sample weight.
    """
    layer = network.layers[-1]
    sums = data.sum(partial(_normal_equations, network)).reshape(len(layer), -1)
    gram = sums[:, : len(layer)]
    moments = sums[:, len(layer) :]
    if not gram[-1, -1]:
        return network
    predicted_totals = gram[-1] @ layer
    scale = np.divide(
        moments[-1],
        predicted_totals,
        out=np.ones_like(predicted_totals),
        where=predicted_totals > 0,
    )
    return network.with_output_layer(
        solve_output_layer(gram, moments, layer * scale, reg_strength * gram[-1, -1])
    )


def select_regularization_strength(
    network: Network,
    train_data: TrainingSet,
    val_data: TrainingSet,
    history: TrainingSet,
) -> float:
    """Select a regularization strength by refitting on ``train_data`` and validating on the later ``val_data``.

    A few weeks of data cannot show whether yearly seasonality is preserved. A candidate is therefore rejected if, on
    the inputs of the longer ``history``, its total output differs too much in correlation or amplitude from that of
    the original network rescaled to the new level.
    """
    refits = {
        strength: refit_output_layer(network, train_data, strength)
        for strength in REGULARIZATION_STRENGTHS
    }
    width = len(network.layers[-1])
    gram = history.sum(partial(_normal_equations, network)).reshape(width, -1)[
        :, :width
    ]
    scatter_matrix = gram - np.outer(gram[-1], gram[-1]) / (gram[-1, -1] or 1.0)

    best_strength = REGULARIZATION_STRENGTHS[0]
    best_error = error_and_gradient(refits[best_strength], val_data)[0]
    base_weights, rescaled_weights = (
        model.layers[-1].sum(axis=1) for model in (network, refits[best_strength])
    )
    base_weights *= gram[-1] @ rescaled_weights / (gram[-1] @ base_weights or 1.0)
    for strength, refit in refits.items():
        summed_weights = np.stack([base_weights, refit.layers[-1].sum(axis=1)])
        (base_var, covariance), (_, refit_var) = (
            summed_weights @ scatter_matrix @ summed_weights.T
        )
        has_similar_amplitude = (
            base_var / _MAX_SWING_CHANGE**2
            <= refit_var
            <= base_var * _MAX_SWING_CHANGE**2
        )
        if (
            best_error
            and has_similar_amplitude
            and covariance >= _MIN_TOTAL_CORR * np.sqrt(base_var * refit_var)
        ):
            if (
                error := error_and_gradient(refit, val_data)[0]
            ) < _ERROR_RATIO_THRESHOLD * best_error:
                best_strength, best_error = strength, error
    return best_strength


def solve_output_layer(
    gram: np.ndarray, moments: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the layer that minimises squared error plus ``penalty`` times its squared L2 distance from ``prior``.

    ``gram`` is ``X.T @ X`` and ``moments`` is ``X.T @ y``, where ``X`` holds the hidden activations followed by a
    column of ones and ``y`` holds the labels. The bias is not penalised. A leading batch axis is supported.
    """
    penalty_matrix = np.diag([penalty] * (len(prior) - 1) + [0.0])
    return np.linalg.solve(gram + penalty_matrix, moments + penalty_matrix @ prior)


def _error_sums(network: Network, examples: Examples) -> np.ndarray:
    """Return the total weight, the sum of squared errors and its backpropagated gradient as one vector."""
    *activations, outputs = network.activations(examples.inputs)
    residuals = outputs - examples.labels
    delta = 2 * residuals * examples.weights[:, None]
    totals = [
        examples.weights.sum() * outputs.shape[1],
        np.vdot(delta, residuals) / 2 + examples.scatter.sum(),
    ]
    gradient: list[np.ndarray] = []
    for depth in reversed(range(len(activations))):
        gradient[:0] = [
            (activations[depth].T @ delta).ravel(),
            np.ones(len(delta)) @ delta,
        ]
        if depth:
            delta = delta @ network.layers[depth][:-1].T * (activations[depth] > 0)
    return np.concatenate([totals, *gradient])


def _normal_equations(network: Network, examples: Examples) -> np.ndarray:
    design_matrix = np.column_stack(
        [network.activations(examples.inputs)[-2], np.ones(len(examples.weights))]
    )
    return (
        (design_matrix.T * examples.weights)
        @ np.column_stack([design_matrix, examples.labels])
    ).ravel()


@dataclass(frozen=True, eq=False)
class _StandardScaler:
    """Standardises inputs and labels. All labels share one standard deviation to preserve their relative scale."""

    input_mean: np.ndarray
    input_scale: np.ndarray
    label_mean: np.ndarray
    label_spread: float

    @classmethod
    def of(cls, data: TrainingSet) -> _StandardScaler:
        def compute_moment_sums(examples: Examples) -> np.ndarray:
            values = np.column_stack([examples.inputs, examples.labels])
            return np.concatenate(
                [
                    [examples.weights.sum()],
                    examples.weights @ values,
                    examples.weights @ values**2,
                ]
            )

        sums = data.sum(compute_moment_sums)
        in_dim = data.shape[0]
        mean, mean_square = (sums[1:] / (sums[0] or 1.0)).reshape(2, -1)
        variance = mean_square - mean**2
        variance[variance <= 1e-12 * mean_square] = 0
        # Features with zero variance in training get a scale of zero, so they cannot affect predictions.
        input_scale = np.divide(
            1,
            np.sqrt(variance[:in_dim]),
            out=np.zeros(in_dim),
            where=variance[:in_dim] > 0,
        )
        label_variance = variance[in_dim:].sum() / max(data.shape[1], 1)
        return cls(
            mean[:in_dim], input_scale, mean[in_dim:], float(np.sqrt(label_variance))
        )

    def apply(self, examples: Examples) -> Examples:
        """Standardise examples, rounding off noise from Spark's summation order that training would amplify."""
        label_std = self.label_spread or 1.0
        return Examples(
            inputs=np.round(
                (examples.inputs - self.input_mean) * self.input_scale,
                _ROUNDING_DECIMALS,
            ),
            labels=np.round(
                (examples.labels - self.label_mean) / label_std, _ROUNDING_DECIMALS
            ),
            weights=examples.weights.astype(np.float32).astype(float),
            scatter=examples.scatter / label_std**2,
        )

    def fold_into(self, network: Network) -> Network:
        layers = [layer.copy() for layer in network.layers]
        layers[0][:-1] *= self.input_scale[:, None]
        layers[0][-1] -= self.input_mean @ layers[0][:-1]
        layers[-1] *= self.label_spread
        layers[-1][-1] += self.label_mean
        return Network(tuple(layers))
