"""NumPy implementation of a class-factored log-bilinear model, run locally within each task.

Consecutive unit ids form about sqrt(n) classes of sqrt(n) units, and both units and classes have embeddings. The
embeddings of the preceding units and their classes are multiplied by per-position matrices and summed into a
predicted vector. Its dot product with a target embedding, plus the log prior, scores a class among all classes
and a unit within its class. Exact probabilities over 100,000 units thus take about 630 dot products per token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Batch size ramps up: small batches converge fastest early on, while larger ones have better throughput.
_FIRST_BATCH_TOKENS = 1024
_LAST_BATCH_TOKENS = 4096
_TOKENS_SEEN_PER_BATCH_TOKEN = 128
_TOKENS_PER_NOISE_DRAW = 32
_NOISE_SAMPLES = 16
_SCORING_BATCH_TOKENS = 4096
_CACHE_BLOCK_TOKENS = 128


@dataclass(frozen=True)
class LogBilinearModel:
    """Log-bilinear model with a unigram ``prior`` over units and all ``parameters`` stacked in one matrix."""

    prior: np.ndarray
    context: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinearModel:
        """Initialize a model with zero target embeddings, so that it predicts the prior."""
        num_embeddings = len(prior) + 2 + len(prior) // _class_size(prior)
        model = cls(
            prior,
            context,
            np.zeros(
                (2 * num_embeddings + context * dimensions, dimensions), np.float32
            ),
        )
        embeddings, _, matrices = model.layers
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.05, embeddings.shape)
        matrices[:] = np.vstack(
            [np.eye(dimensions) / distance for distance in range(1, context + 1)]
        )
        return model

    @property
    def layers(self) -> list[np.ndarray]:
        """Views of the context embeddings, the target embeddings (bias last), and the stacked position matrices.

        Each embedding table has one row per unit, one for start-of-text padding, and one per class.
        """
        num_embeddings = (
            len(self.parameters) - self.context * self.parameters.shape[1]
        ) // 2
        return [
            self.parameters[:num_embeddings],
            self.parameters[num_embeddings : 2 * num_embeddings],
            self.parameters[2 * num_embeddings :],
        ]

    def class_rows(self, units: np.ndarray) -> np.ndarray:
        return len(self.prior) + 1 + units // _class_size(self.prior)

    def with_parameters(self, parameters: np.ndarray) -> LogBilinearModel:
        return replace(self, parameters=np.array(parameters, np.float32))

    def histories(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each unit's padded context window, most recent first. ``offsets`` marks the text boundaries."""
        positions = np.arange(len(units)) - np.repeat(offsets[:-1], np.diff(offsets))
        pad_id = len(self.prior)
        lags = range(1, self.context + 1)
        return np.column_stack(
            [np.where(positions >= lag, np.roll(units, lag), pad_id) for lag in lags]
        )

    def log_probabilities(self, histories: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its history, normalised over all units.

        Tokens are grouped by class so that both normalisers reduce to plain matrix multiplications.
        """
        class_size = _class_size(self.prior)
        targets = self.layers[1]
        class_prior = np.add.reduceat(
            self.prior, np.arange(0, len(self.prior), class_size)
        )
        class_targets = targets[len(self.prior) + 1 :][: len(class_prior)]
        order = np.argsort((units // class_size).astype(np.uint16), kind="stable")
        log_probs = np.log(self.prior)[units]
        for start in range(0, len(units), _SCORING_BATCH_TOKENS):
            batch_indices = order[start : start + _SCORING_BATCH_TOKENS]
            labels, (_, predicted) = units.take(batch_indices), self._predict(
                histories.take(batch_indices, axis=0)
            )
            label_targets = targets.take(labels, axis=0) + class_targets.take(
                labels // class_size, axis=0
            )
            scores = np.einsum("ij,ij->i", predicted, label_targets)
            scores = scores - _log_normalisers(predicted, class_targets, class_prior)
            runs = np.unique(
                labels // class_size, return_index=True, return_counts=True
            )
            for class_id, run_start, count in zip(*runs, strict=True):
                members = slice(class_id * class_size, (class_id + 1) * class_size)
                run = slice(run_start, run_start + count)
                member_prior = self.prior[members] / class_prior[class_id]
                scores[run] -= _log_normalisers(
                    predicted[run], targets[members][: len(member_prior)], member_prior
                )
            log_probs[batch_indices] += scores
        return log_probs

    def contrast_gradient(
        self, histories: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of a batch's NCE loss as row indices into ``parameters`` and their gradients.

        The loss discriminates the true ``units`` from noise sampled from the prior, at both class and unit
        level. Tokens are split into equal groups, one per row of ``noise``, and each group shares the
        negative samples in its row. The log prior cancels out of the log-odds, and no normalisation is needed.
        """
        _, targets, matrices = self.layers
        inputs, predicted = self._predict(histories)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        pos_targets = neg_targets = pos_error_sum = neg_error_sum = grad_predicted = 0
        for pos_rows, neg_rows in (
            (self.class_rows(units), self.class_rows(noise)),
            (units, noise),
        ):
            pos_targets = pos_targets + targets.take(pos_rows, axis=0)
            neg_targets = neg_targets + targets.take(neg_rows, axis=0)
            pos_errors = (
                _sigmoid(
                    np.einsum("ij,ij->i", predicted, pos_targets) - log_noise_ratio
                )[:, None]
                - 1
            )
            neg_errors = _sigmoid(
                grouped @ neg_targets.swapaxes(1, 2) - log_noise_ratio
            )
            grad_predicted = (
                grad_predicted
                + pos_errors * pos_targets
                + (neg_errors @ neg_targets).reshape(pos_targets.shape)
            )
            pos_error_sum = pos_error_sum + pos_errors
            neg_error_sum = neg_error_sum + neg_errors
        grad_predicted[:, -1] = 0

        context_rows, grad_context = _sum_rows_by_index(
            histories.ravel(), (grad_predicted @ matrices.T).reshape(histories.size, -1)
        )
        sparse_grads = [
            (self.class_rows(context_rows), grad_context),
            (len(targets) + self.class_rows(units), pos_error_sum * predicted),
            (
                len(targets) + self.class_rows(noise),
                neg_error_sum.swapaxes(1, 2) @ grouped,
            ),
            (len(targets) + units, pos_errors * predicted),
            (len(targets) + noise, neg_errors.swapaxes(1, 2) @ grouped),
        ]
        rows, grad_rows = _sum_rows_by_index(
            np.concatenate([indices.ravel() for indices, _ in sparse_grads]),
            np.concatenate(
                [values.reshape(indices.size, -1) for indices, values in sparse_grads]
            ),
        )
        matrix_rows = np.arange(2 * len(targets), len(self.parameters))
        return np.concatenate([context_rows, rows, matrix_rows]), np.concatenate(
            [grad_context, grad_rows, inputs.T @ grad_predicted]
        )

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors (last element 1 for the bias)."""
        embeddings, _, matrices = self.layers
        context = embeddings.take(histories, axis=0) + embeddings.take(
            self.class_rows(histories), axis=0
        )
        inputs = context.reshape(len(histories), -1)
        predicted = inputs @ matrices
        predicted[:, -1] = 1
        return inputs, predicted


class ContrastiveTrainer:
    """Trains a copy of a model using noise-contrastive estimation (NCE) with sparse AdaGrad updates."""

    def __init__(
        self, model: LogBilinearModel, learning_rate: float, rng: np.random.Generator
    ):
        self.model = model.with_parameters(model.parameters)
        self.tokens = 0
        self._rate = np.float32(learning_rate)
        self._random = rng
        self._squares = np.ones(len(model.parameters), np.float32)
        self._averaging = np.full(
            model.parameters.shape[1], 1 / model.parameters.shape[1], np.float32
        )

    def learn(self, units: np.ndarray, offsets: np.ndarray) -> None:
        """Run one shuffled pass over the texts delimited by ``offsets``, repeating tokens to pad the last group."""
        histories = self.model.histories(units, offsets)
        prior = self.model.prior
        parameters = self.model.parameters
        order = np.resize(
            self._random.permutation(len(units)),
            len(units) + -len(units) % _TOKENS_PER_NOISE_DRAW,
        )
        groups = order.reshape(-1, _TOKENS_PER_NOISE_DRAW)
        samples = np.repeat(
            np.arange(len(prior)),
            self._random.multinomial(len(groups) * _NOISE_SAMPLES, prior),
        )
        noise = self._random.permutation(samples).reshape(len(groups), -1)
        batch_tokens = min(
            max(self.tokens // _TOKENS_SEEN_PER_BATCH_TOKEN, _FIRST_BATCH_TOKENS),
            _LAST_BATCH_TOKENS,
        )
        for start in range(
            0, len(groups), step := batch_tokens // _TOKENS_PER_NOISE_DRAW
        ):
            batch_slice = slice(start, start + step)
            batch = groups[batch_slice].ravel()
            rows, gradient = self.model.contrast_gradient(
                histories.take(batch, axis=0), units[batch], noise[batch_slice]
            )
            self._squares[rows] = grad_sq_sums = (
                self._squares.take(rows) + np.square(gradient) @ self._averaging
            )
            gradient *= np.repeat(
                self._rate / np.sqrt(grad_sq_sums), gradient.shape[1]
            ).reshape(gradient.shape)
            _view_rows_as_items(parameters).put(
                rows, _view_rows_as_items(parameters.take(rows, axis=0) - gradient)
            )
        self.tokens += len(units)


def _class_size(prior: np.ndarray) -> int:
    return math.isqrt(len(prior) - 1) + 1


def _log_normalisers(
    predicted: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return ``log(sum(prior * exp(score)))`` over all targets for each predicted vector.

    Uses float32 and ``exp2`` for speed. Sums at risk of overflow or underflow are recomputed in log space.
    """
    scaled_targets = np.ascontiguousarray(targets.T / np.log(2), np.float32)
    weights = prior.astype(np.float32)
    sums = np.empty(len(predicted))
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for start in range(0, len(predicted), _CACHE_BLOCK_TOKENS):
            scores = predicted[start : start + _CACHE_BLOCK_TOKENS] @ scaled_targets
            sums[start : start + _CACHE_BLOCK_TOKENS] = (
                np.exp2(scores, out=scores) @ weights
            )
        log_sums = np.log(sums)
    if (out_of_range := ~(np.abs(log_sums) < 60)).any():
        log_sums[out_of_range] = np.logaddexp.reduce(
            predicted[out_of_range] @ targets.T + np.log(prior), axis=1
        )
    return log_sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``indices`` and the sum of ``rows`` for each. Accumulates in place, mutating ``rows``."""
    positions = np.arange(len(indices), dtype=np.int32)
    position_by_index = np.empty(indices.max() + 1, np.int32)
    position_by_index[indices] = positions
    destinations = position_by_index.take(indices)
    representatives = np.flatnonzero(destinations == positions)
    duplicates = np.flatnonzero(destinations != positions)
    # View adjacent values as complex numbers so that each addition handles two at once.
    pairs = rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    flat_indices = (
        np.arange(pairs.size)
        .reshape(pairs.shape)
        .take(destinations.take(duplicates), axis=0)
    )
    np.add.at(
        pairs.ravel(), flat_indices.ravel(), pairs.take(duplicates, axis=0).ravel()
    )
    return indices.take(representatives), rows.take(representatives, axis=0)


def _view_rows_as_items(matrix: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single item, which NumPy scatters much faster than individual elements."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()
