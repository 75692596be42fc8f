"""A small character-level bidirectional LSTM with a CRF output layer.

Windows are processed in batches: arrays are indexed by position first and by window last, so each
time step is one matrix product for the whole batch. Gates and cell states use clipping instead of
sigmoid and tanh, which makes inference over every character of a corpus several times cheaper.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

EMBEDDING_DIM = 8
HIDDEN_DIM = 12
# Codes above the ASCII range: non-ASCII Latin letters, all other characters, and padding.
LATIN, OTHER, BEYOND = 128, 129, 130
OUTSIDE_TAG = 0
FORBIDDEN_TRANSITION_SCORE = -30.0
LEARNING_RATE = 0.01


def encode_characters(text: str) -> np.ndarray:
    """Map each character to its input code. Digits share one code so the model learns formats."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = np.minimum(code_points, LATIN).astype(np.uint8)
    codes[(code_points >= 0x250) | ((code_points >= LATIN) & (code_points < 0xC0))] = (
        OTHER
    )
    codes[(codes > ord("0")) & (codes <= ord("9"))] = ord("0")
    return codes


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF with BIO tags: O is 0, and for kind k, B is ``2k + 1`` and I is ``2k + 2``."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_kinds: int, rng: np.random.Generator) -> "Network":
        n_tags = 2 * n_kinds + 1
        gates = rng.normal(0, 0.08, (2, 4 * HIDDEN_DIM, EMBEDDING_DIM + HIDDEN_DIM + 1))
        gates[:, :, -1] = np.repeat([0.5, 0.7, 0.6, 0.0], HIDDEN_DIM)
        transitions = np.zeros((n_tags, n_tags))
        for inside_tag in range(2, n_tags, 2):
            transitions[:, inside_tag] = FORBIDDEN_TRANSITION_SCORE
            transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
        embedding = rng.normal(0, 0.5, (BEYOND + 1, EMBEDDING_DIM))
        output = rng.normal(0, 0.3, (2, n_tags, HIDDEN_DIM))
        bias = np.zeros((n_tags, 1))
        return cls(
            *(
                x.astype(np.float32)
                for x in (embedding, gates, output, bias, transitions)
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.bias, self.transitions]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Run one Adam step per batch of codes and target tags, with learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(x) for x in self.parameters] for _ in range(2)
        )
        for step, (codes, tags) in zip(range(1, steps + 1), batches):
            gradients = self.loss_and_gradients(codes, tags)[1]
            grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
            step_size = (
                LEARNING_RATE * min(1, 2 - 2 * step / steps) * np.sqrt(1 - 0.99**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(grad_norm, 1)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding."""
        scores = self._emissions(codes)
        all_outside_score = scores[:, OUTSIDE_TAG].sum(axis=0, dtype=np.float64)
        all_outside_score += (len(codes) - 1) * self.transitions[
            OUTSIDE_TAG, OUTSIDE_TAG
        ]
        transitions = np.repeat(self.transitions[:, :, None], codes.shape[1], axis=2)
        for previous, current in zip(scores, scores[1:]):
            current += (previous[:, None] + transitions).max(axis=0)

        # Most windows contain no spans, so skip backtracking for them.
        active_windows = np.flatnonzero(
            scores[-1].max(axis=0) > all_outside_score + 0.05
        )
        scores = scores[:, :, active_windows]
        path = np.empty((len(codes), len(active_windows)), np.int8)
        path[-1] = scores[-1].argmax(axis=0)
        for t in range(len(codes) - 2, -1, -1):
            path[t] = (scores[t] + self.transitions[:, path[t + 1]]).argmax(axis=0)
        tags = np.full(codes.shape, OUTSIDE_TAG, np.int8)
        tags[:, active_windows] = path
        return tags

    def loss_and_gradients(
        self, codes: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of the tags and its gradient for each parameter."""
        tape = []
        emissions = self._emissions(codes, tape)
        loss, grad_emissions, grad_transitions = _crf_gradients(
            emissions, self.transitions, tags
        )
        inputs, gates, cells = map(np.stack, zip(*tape))
        grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1).astype(
            gates.dtype
        )
        grad_gates = self._through_time(self.output.mT @ grad_scores, gates, cells)

        grad_inputs = (self.gates[:, :, :EMBEDDING_DIM].mT @ grad_gates).transpose(
            2, 0, 1, 3
        )
        input_codes = np.stack([codes, codes[::-1]], axis=1).ravel()
        hidden = gates[:, :, 2 * HIDDEN_DIM : 3 * HIDDEN_DIM] * cells
        return loss, [
            np.stack(
                [np.bincount(input_codes, x.ravel(), BEYOND + 1) for x in grad_inputs],
                axis=1,
            ),
            (grad_gates @ inputs.mT).sum(axis=0),
            (grad_scores @ hidden.mT).sum(axis=0),
            grad_emissions.sum(axis=(0, 2))[:, None],
            grad_transitions,
        ]

    def _emissions(self, codes: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (position, tag, window), both directions in one pass."""
        length, n_windows = codes.shape
        scores = np.tile(self.bias, (length, 1, n_windows))
        inputs = np.zeros(
            (2, EMBEDDING_DIM + HIDDEN_DIM + 1, n_windows), self.gates.dtype
        )
        inputs[:, -1] = 1
        hidden = inputs[:, EMBEDDING_DIM:-1]
        cell = np.zeros_like(hidden)
        gates = self.gates @ inputs
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * HIDDEN_DIM]
        for t, step_codes in enumerate(np.stack([codes, codes[::-1]], axis=1)):
            inputs[:, :EMBEDDING_DIM] = self.embedding.take(step_codes, axis=0).mT
            np.matmul(self.gates, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            cell *= forget_gate
            cell += input_gate * candidate
            cell.clip(-1, 1, out=cell)
            if tape is not None:
                tape.append((inputs.copy(), gates.copy(), cell.copy()))
            np.multiply(output_gate, cell, out=hidden)
            forward, backward = self.output @ hidden
            scores[t] += forward
            scores[length - 1 - t] += backward
        return scores

    def _through_time(
        self, grad_hidden: np.ndarray, gates: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time from the hidden states to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        grad_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
        grad_gates *= (np.abs(gates) < 1) & (gates != 0)
        grad_input_gate, grad_forget_gate, grad_output_gate, grad_candidate = np.split(
            grad_gates, 4, axis=2
        )
        recurrent_weights = self.gates[:, :, EMBEDDING_DIM:-1].mT.copy()
        unclipped = np.abs(cells) < 1
        grad_h_next = grad_c_next = 0
        for t in range(len(gates) - 1, -1, -1):
            grad_h = grad_hidden[t] + grad_h_next
            grad_c = (grad_h * output_gate[t] + grad_c_next) * unclipped[t]
            grad_input_gate[t] *= grad_c
            grad_forget_gate[t] *= grad_c
            grad_output_gate[t] *= grad_h
            grad_candidate[t] *= grad_c
            grad_h_next = recurrent_weights @ grad_gates[t]
            grad_c_next = grad_c * forget_gate[t]
        return grad_gates


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients with the forward-backward algorithm.

    The gradients are the expected minus the observed counts of tags and transitions.
    """
    emissions = emissions.astype(np.float64) - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(tags)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_emissions /= scales
    for t in range(len(tags) - 2, -1, -1):
        backward[t] = exp_transitions @ (exp_emissions[t + 1] * backward[t + 1])

    observed_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (observed_tags[:-1] @ observed_tags[1:].mT).sum(axis=0)
    expected_transitions = (forward[:-1] @ (exp_emissions * backward)[1:].mT).sum(
        axis=0
    ) * exp_transitions
    gold_score = (emissions * observed_tags).sum() + (
        transitions * observed_transitions
    ).sum()
    loss = np.log(scales).sum() - gold_score
    return (
        loss,
        forward * backward - observed_tags,
        expected_transitions - observed_transitions,
    )
