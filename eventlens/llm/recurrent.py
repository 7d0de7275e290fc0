"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences as (step, sequence, feature), which steps are real, and each step's place in reverse order."""
    sizes = np.array([len(s) for s in sequences])
    steps = np.arange(sizes.max())[:, None]
    real = steps < sizes
    values = np.zeros((*real.shape, sequences[0].shape[1]), np.float32)
    for i, sequence in enumerate(sequences):
        values[: len(sequence), i] = sequence
    return values, real, np.where(real, sizes - 1 - steps, steps)


class _Direction:
    """One LSTM layer; keeps what :meth:`gradients` needs of its last run."""

    def __init__(self, into: np.ndarray, around: np.ndarray, bias: np.ndarray) -> None:
        self.into, self.around, self.bias = into, around, bias

    def run(self, x: np.ndarray) -> np.ndarray:
        size = len(self.around)
        fed = x @ self.into + self.bias
        self.x, self.gates = x, np.empty_like(fed)
        self.cells, self.out = (np.zeros((len(x) + 1, x.shape[1], size), np.float32) for _ in range(2))
        for t in range(len(x)):
            z = fed[t] + self.out[t - 1 if t else -1] @ self.around
            gates = self.gates[t]
            gates[:, : 3 * size] = _sigmoid(z[:, : 3 * size])
            gates[:, 3 * size :] = np.tanh(z[:, 3 * size :])
            take, keep, show, new = np.split(gates, 4, axis=1)
            self.cells[t] = keep * self.cells[t - 1 if t else -1] + take * new
            self.out[t] = show * np.tanh(self.cells[t])
        return self.out[:-1]

    def gradients(self, out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights, given that of the outputs."""
        dz = np.empty_like(self.gates)
        dh = dc = np.zeros_like(out[0])
        for t in range(len(out) - 1, -1, -1):
            take, keep, show, new = np.split(self.gates[t], 4, axis=1)
            before, bent = self.cells[t - 1 if t else -1], np.tanh(self.cells[t])
            dh = dh + out[t]
            dc = dc + dh * show * (1 - bent**2)
            parts = dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)
            dz[t] = np.concatenate(parts, axis=1)
            dh, dc = dz[t] @ self.around.T, dc * keep
        earlier = np.concatenate([self.out[-1:], self.out[: len(out) - 1]])
        flat = lambda a: a.reshape(-1, a.shape[-1])
        return [flat(self.x).T @ flat(dz), flat(earlier).T @ flat(dz), flat(dz).sum(axis=0)]


@dataclass(frozen=True)
class Labeller:
    """Weights of both directions and of the output."""

    weights: tuple[np.ndarray, ...]

    def _run(self, x: np.ndarray, back: np.ndarray) -> tuple[list[_Direction], np.ndarray, np.ndarray]:
        lanes = np.arange(x.shape[1])
        ways = [_Direction(*self.weights[:3]), _Direction(*self.weights[3:6])]
        seen = np.concatenate([ways[0].run(x), ways[1].run(x[back, lanes])[back, lanes]], axis=2)
        return ways, seen, _sigmoid(seen @ self.weights[6] + self.weights[7])

    def probabilities(self, sequences: list[np.ndarray], steps: int = 16384) -> list[np.ndarray]:
        """Each item's probability of label 1; ``steps`` bounds how many items run side by side."""
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        while order:
            group = order[-max(1, steps // len(sequences[order[-1]])) :]
            del order[-len(group) :]
            x, _, back = _padded([sequences[i] for i in group])
            scores = self._run(x, back)[2]
            for lane, i in enumerate(group):
                found[i] = scores[: len(sequences[i]), lane]
        return found


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 24, passes: int = 6, group: int = 32, rate: float = 0.01, seed: int = 1) -> Labeller:
    """Train on sequences of feature rows and their labels, 0 or 1, by Adam."""
    pick = np.random.default_rng(seed)
    width = sequences[0].shape[1]
    weights = []
    for _ in range(2):
        bias = np.zeros(4 * hidden, np.float32)
        bias[hidden : 2 * hidden] = 1  # at first, remember
        weights += [pick.normal(0, n**-0.5, (n, 4 * hidden)).astype(np.float32) for n in (width, hidden)] + [bias]
    weights += [np.zeros(2 * hidden, np.float32), np.zeros(1, np.float32)]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    turns = passes * -(-len(sequences) // group)
    step = 0
    for _ in range(passes):
        # pages of like length go together; the groups come in random order
        order = np.array(sorted(range(len(sequences)), key=lambda i: (len(sequences[i]), pick.random())))
        groups = np.array_split(order, -(-len(order) // group))
        for at in pick.permutation(len(groups)):
            chosen = groups[at]
            x, real, back = _padded([sequences[i] for i in chosen])
            truth = _padded([labels[i].reshape(-1, 1) for i in chosen])[0][:, :, 0]
            ways, seen, score = Labeller(tuple(weights))._run(x, back)
            miss = (score - truth) * real / real.sum()
            spread = miss[:, :, None] * weights[6]
            lanes = np.arange(x.shape[1])
            forth, around = spread[:, :, :hidden], spread[:, :, hidden:][back, lanes]
            slopes = ways[0].gradients(forth) + ways[1].gradients(around) + [(seen * miss[:, :, None]).sum(axis=(0, 1)), miss.sum(keepdims=True)[0]]
            step += 1
            pace = rate * (1 - 0.95 * step / turns)
            for i, slope in enumerate(slopes):
                slope = np.clip(slope, -1, 1)
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                weights[i] = weights[i] - pace * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-7)
    return Labeller(tuple(w.astype(np.float32) for w in weights))
