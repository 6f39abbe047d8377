"""A small bidirectional LSTM that tags sequences, trained and applied in numpy.

Sequences lie side by side: arrays have one row per step and one column per
sequence. A step's input is a symbol (whole number) or a vector. The output layer
may chain the tags by learned transitions (a linear-chain CRF).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class Tagger:
    """Weights by name: input and recurrent weights of both directions, output layer, tag transitions."""

    inputs: int
    hidden: int
    tags: int
    chained: bool
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        random, h = np.random.default_rng(7), self.hidden
        shapes = {"in0": (self.inputs, 4 * h), "in1": (self.inputs, 4 * h), "re0": (h, 4 * h), "re1": (h, 4 * h), "out": (2 * h, self.tags)}
        self.weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        for name, shape in {"bias0": (4 * h,), "bias1": (4 * h,), "tag": (self.tags,), "chain": (self.tags, self.tags)}.items():
            self.weights[name] = np.zeros(shape, np.float32)
        for name in ("bias0", "bias1"):
            self.weights[name][h : 2 * h] = 1  # remember at first

    def _direction(self, x: np.ndarray, k: int, keep: list | None, carried: list[np.ndarray] | None = None) -> np.ndarray:
        """Hidden states of one direction. `keep` gets what the gradient needs, by step.

        `carried` holds the state and cell of the steps read before, if any, and gets those of the last step.
        """
        w, h = self.weights, self.hidden
        inward, again, bias = w[f"in{k}"].copy(), w[f"re{k}"].copy(), w[f"bias{k}"].copy()
        for weight in (inward, again, bias):
            weight[..., : 3 * h] *= 0.5  # sigmoid(z) is tanh(z / 2) / 2 + 1 / 2
        symbols = x.dtype.kind in "iu"
        if symbols:
            inward += bias
        state, cell = carried or (np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32))
        states = np.empty((len(x), x.shape[1], h), np.float32)
        for t in range(len(x))[:: 1 - 2 * k]:
            z = inward[x[t]] if symbols else x[t] @ inward + bias
            z += state @ again
            np.tanh(z, out=z)
            gates = z[:, : 3 * h]
            gates *= 0.5
            gates += 0.5
            before = cell
            cell = gates[:, h : 2 * h] * cell
            cell += gates[:, :h] * z[:, 3 * h :]
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((t, z, before, bent, state))
            state = gates[:, 2 * h :] * bent
            states[t] = state
        if carried is not None:
            carried[:] = state, cell
        return states

    def read_on(self, x: np.ndarray, k: int, carried: list[np.ndarray]) -> np.ndarray:
        """Hidden states of the next steps of long sequences, read ahead (k = 0) or back from their ends (k = 1).

        Steps come in reading order. `carried` is an empty list for the first ones, and the same list for all later ones.
        """
        return self._direction(x[::-1], 1, None, carried)[::-1] if k else self._direction(x, 0, None, carried)

    def step_scores(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """The score of every tag at every step of one sequence, from its hidden states of both directions."""
        out = self.weights["out"]
        return ahead @ out[: self.hidden] + back @ out[self.hidden :] + self.weights["tag"]

    def scores(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        """The score of every tag at every step, (steps, sequences, tags)."""
        w, h = self.weights, self.hidden
        ahead, back = (self._direction(x, k, keep[k] if keep else None) for k in (0, 1))
        flat = w["out"][:h].T @ ahead.reshape(-1, h).T  # tag by tag, which makes the best tag quick to find
        flat += w["out"][h:].T @ back.reshape(-1, h).T
        flat += w["tag"][:, None]
        found = flat.reshape(self.tags, *x.shape[:2]).transpose(1, 2, 0)
        if keep:
            keep[0].append(ahead)
            keep[1].append(back)
        return found

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of every column, (steps, sequences)."""
        if not self.chained:
            return scores.argmax(axis=2)
        chain = self.weights["chain"]
        best = np.zeros(scores.shape[:2], np.int64)
        # n steps away from tag 0 take n + 1 transitions. They can't pay if each step loses more than two could win.
        lead = scores[:, :, 0] - scores[:, :, 1:].max(axis=2)
        rest = np.flatnonzero(lead.min(axis=0) <= 2 * (chain.max() - chain[0, 0]))
        if not len(rest):
            return best
        steps = np.ascontiguousarray(scores[:, rest].transpose(0, 2, 1))
        total, came = steps[0], []
        for step in steps[1:]:
            paths = total[:, None] + chain[:, :, None]
            total = paths.max(axis=0)
            came.append(np.argmax(paths == total, axis=0).astype(np.int8))
            total = total + step
        tag = total.argmax(axis=0)
        each = np.arange(len(rest))
        best[-1, rest] = tag
        for t in range(len(came) - 1, -1, -1):
            tag = came[t][tag, each]
            best[t, rest] = tag
        return best

    def _loss_gradient(self, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus observed tags and transitions, per sequence on average."""
        chain, steps = self.weights["chain"], len(scores)
        scores = np.ascontiguousarray(scores)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + chain, 1) + scores[t]
            back[steps - 1 - t] = _log_sum(chain + (back[steps - t] + scores[steps - t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        tags = np.exp(ahead + back - total[:, None])
        np.put_along_axis(tags, gold[:, :, None], np.take_along_axis(tags, gold[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + chain + (back[1:] + scores[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        return tags / gold.size, pairs / gold.size

    def gradient(self, x: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean negative log-likelihood of the gold tags."""
        w, h, keep = self.weights, self.hidden, ([], [])
        errors, pairs = self._loss_gradient(self.scores(x, keep), gold)
        found = {"tag": errors.sum(axis=(0, 1)), "chain": pairs if self.chained else np.zeros_like(pairs)}
        parts = []
        for k in (0, 1):
            states = keep[k].pop()
            parts.append(np.einsum("tbh,tbk->hk", states, errors))
            outer = errors @ w["out"][k * h : k * h + h].T
            again, bias, inward = np.zeros_like(w[f"re{k}"]), np.zeros_like(w[f"bias{k}"]), np.zeros_like(w[f"in{k}"])
            d_state, d_cell = np.zeros_like(states[0]), np.zeros_like(states[0])
            for t, z, before, bent, state in reversed(keep[k]):
                enter, hold, leave, new = (z[:, i * h : i * h + h] for i in range(4))
                d_state = d_state + outer[t]
                d_cell = d_cell + d_state * leave * (1 - bent * bent)
                d_z = np.concatenate(
                    [d_cell * new * enter * (1 - enter), d_cell * before * hold * (1 - hold), d_state * bent * leave * (1 - leave), d_cell * enter * (1 - new * new)], axis=1
                )
                again += state.T @ d_z
                bias += d_z.sum(axis=0)
                if x.dtype.kind in "iu":
                    np.add.at(inward, x[t], d_z)
                else:
                    inward += x[t].T @ d_z
                d_state, d_cell = d_z @ w[f"re{k}"].T, d_cell * hold
            found |= {f"re{k}": again, f"bias{k}": bias, f"in{k}": inward}
        return found | {"out": np.concatenate(parts)}

    def fit(self, x: np.ndarray, gold: np.ndarray, steps: int, batch: int, rate: float = 0.02) -> Tagger:
        """Train on the columns of x by Adam, in a fixed random order."""
        random = np.random.default_rng(11)
        first = {name: np.zeros_like(v) for name, v in self.weights.items()}
        second = {name: np.zeros_like(v) for name, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = random.integers(0, x.shape[1], batch)
            slower = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            for name, g in self.gradient(x[:, some], gold[:, some]).items():
                g = np.clip(g, -1, 1)
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - slower * change).astype(np.float32)
        return self
