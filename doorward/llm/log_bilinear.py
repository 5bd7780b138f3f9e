"""A log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012)."""

from math import log
from typing import NamedTuple

import numpy as np

CONTEXT_SIZE = 2

# Each minibatch is split into groups of tokens; tokens in the same group share their noise samples.
_GROUPS, _GROUP_TOKENS, _NOISE_SAMPLES = 64, 32, 8
_LEARNING_RATE = 0.1


class Network(NamedTuple):
    """Model parameters. A token's logit is its unigram log-probability + bias + dot(output embedding, `predict`)."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    def read(self, contexts: np.ndarray) -> np.ndarray:
        """Look up and concatenate the input embeddings of each context."""
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Predict the next-token embedding for each context."""
        return self.read(contexts) @ self.positions


def initialize_network(vocab_size: int, embedding_dim: int, seed: int) -> Network:
    """Create a network equivalent to the unigram model (zero output embeddings), with an extra padding input."""
    inputs = np.random.default_rng(seed).normal(0, 0.1, (vocab_size + 1, embedding_dim))
    params = (
        inputs,
        np.tile(np.eye(embedding_dim), (CONTEXT_SIZE, 1)),
        np.zeros((vocab_size, embedding_dim)),
        np.zeros(vocab_size),
    )
    return Network(*(param.astype(np.float32) for param in params))


class Trainer:
    """Trains a copy of a network with AdaGrad, sampling noise from the unigram distribution."""

    def __init__(self, start: Network, unigram: np.ndarray, rng: np.random.Generator):
        # A plain copy would keep the unpickled dtype object, for which `np.add.at` is many times slower.
        self.network = Network(*(param.astype(np.float32) for param in start))
        self._squares = [np.ones_like(param) for param in self.network]
        self._noise_bounds = np.cumsum(unigram)[:-1]
        self._random = rng

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch on the shuffled examples, wrapping around to pad the last group."""
        n_groups = -(-len(targets) // _GROUP_TOKENS)
        indices = np.resize(
            self._random.permutation(len(targets)), (n_groups, _GROUP_TOKENS)
        )
        noise = np.searchsorted(
            self._noise_bounds, self._random.random((n_groups, _NOISE_SAMPLES))
        )
        for offset in range(0, n_groups, _GROUPS):
            batch_idx = indices[offset : offset + _GROUPS]
            batch_noise = noise[offset : offset + _GROUPS]
            gradients = compute_gradients(
                self.network,
                contexts.take(batch_idx.ravel(), axis=0),
                targets[batch_idx],
                batch_noise,
            )
            for param, accumulator, gradient in zip(
                self.network, self._squares, gradients, strict=True
            ):
                accumulator += gradient * gradient
                param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)


def compute_gradients(
    network: Network, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
) -> Network:
    """Compute the logistic loss gradients for classifying each row of `targets` against the same row of `noise`.

    Logits are relative to the unigram model, which is also the noise distribution, so it cancels out of the odds.
    """
    context_emb = network.read(contexts)
    predicted = (context_emb @ network.positions).reshape(*targets.shape, -1)
    target_emb = network.outputs.take(targets, axis=0)
    noise_emb = network.outputs.take(noise, axis=0)
    biases = network.biases - log(noise.shape[1])
    target_error = (
        _sigmoid(np.einsum("gtd,gtd->gt", predicted, target_emb) + biases[targets]) - 1
    )
    noise_error = _sigmoid(
        predicted @ noise_emb.transpose(0, 2, 1) + biases[noise][:, None]
    )

    grad_predicted = (
        target_error[..., None] * target_emb + noise_error @ noise_emb
    ).reshape(len(contexts), -1)
    return Network(
        inputs=_scatter_add_rows(
            network.inputs, contexts, grad_predicted @ network.positions.T
        ),
        positions=context_emb.T @ grad_predicted,
        outputs=_scatter_add_rows(
            network.outputs, targets, target_error[..., None] * predicted
        )
        + _scatter_add_rows(
            network.outputs, noise, noise_error.transpose(0, 2, 1) @ predicted
        ),
        biases=_scatter_add_rows(biases, targets, target_error)
        + _scatter_add_rows(biases, noise, noise_error.sum(axis=1)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 60)))


def _scatter_add_rows(
    template: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum `values` by row index into a new array with the shape and dtype of `template`."""
    sums = np.zeros(template.size, template.dtype)
    width = template.size // len(template)
    np.add.at(
        sums,
        np.arange(template.size).reshape(-1, width).take(row_indices, axis=0).ravel(),
        values.ravel(),
    )
    return sums.reshape(template.shape)
