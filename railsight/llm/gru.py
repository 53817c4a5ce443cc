"""A small gated recurrent language model in numpy, with a class-factored softmax.

The model reads token streams laid out in lanes side by side. Words of a
frequent class get their probability from the state; those of a tail class
only get that of their class, and the caller adds what it knows of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 256
WINDOW = 24
#: Lanes side by side in training, at most; fewer if they would make less than so many steps.
TRAINED_LANES, LEAST_STEPS = 256, 100
#: Rows whose probabilities are computed at once, so that they stay in the processor's cache.
ROWS = 1024


def lanes(documents: list[np.ndarray], width: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and document numbers as (steps, lanes), both -1 where a lane has ended.

    The longest documents go first, each to the shortest lane; lanes are
    sorted by length, so those still running are always the first ones.
    """
    width = max(1, min(width, len(documents)))
    ends = np.zeros(width, dtype=np.int64)
    placed: list[tuple[int, int, int]] = []
    for k in sorted(range(len(documents)), key=lambda k: -len(documents[k])):
        lane = int(ends.argmin())
        placed.append((k, lane, int(ends[lane])))
        ends[lane] += len(documents[k])
    place = np.argsort(np.argsort(-ends, kind="stable"))
    tokens = np.full((int(ends.max(initial=0)), width), -1, dtype=np.int32)
    owner = tokens.copy()
    for k, lane, start in placed:
        tokens[start:start + len(documents[k]), place[lane]] = documents[k]
        owner[start:start + len(documents[k]), place[lane]] = k
    return tokens, owner


def even_lanes(documents: list[np.ndarray], width: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """As ``lanes``, but in random order and with documents cut where a lane is full, so that all lanes run to the end."""
    order = np.random.default_rng(seed).permutation(len(documents))
    tokens = np.concatenate([documents[k] for k in order]).astype(np.int32)
    owner = np.repeat(order, [len(documents[k]) for k in order]).astype(np.int32)
    steps = -(-len(tokens) // width)
    filled = lambda x: np.pad(x, (0, steps * width - len(x)), constant_values=-1).reshape(width, steps).T
    return filled(tokens), filled(owner)


def _exp(x: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Overwrites ``x`` with its exponentials and returns their sums by row, and the logarithms of the sums.

    Rows are shifted first if ``bound``, which no value exceeds, could overflow;
    the logarithms are those without the shift.
    """
    shift = np.float32(0)
    if bound > 60:
        shift = x.max(axis=1, keepdims=True)
        x -= shift
    np.exp(x, out=x)
    total = x.sum(axis=1, keepdims=True)
    return total, np.log(total) + shift


class RecurrentModel:
    """Symbols 0 .. classes * size - 1 are words, ``size`` to a class; each symbol after them is a tail class.

    Symbol 0 ends a document, and also stands before its first token.
    """

    def __init__(self, counts: np.ndarray, classes: int, size: int, hidden: int = 16, seed: int = 7):
        self.classes, self.size, self.hidden = classes, size, hidden
        random = np.random.default_rng(seed)
        inner = counts[:classes * size].reshape(classes, size) + 0.1
        share = np.concatenate([inner.sum(axis=1), counts[classes * size:] + 0.1])
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "input": normal(len(counts), 3 * hidden), "state": normal(hidden, 3 * hidden),
            "class": normal(hidden, len(share)) * 0.1, "class_bias": np.log(share / share.sum()).astype(np.float32),
            "word": normal(classes, hidden, size) * 0.1,
            "word_bias": np.log(inner / inner.sum(axis=1, keepdims=True)).astype(np.float32)}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def _class_of(self, symbols: np.ndarray) -> np.ndarray:
        words = self.classes * self.size
        return np.where(symbols < words, symbols // self.size, symbols - words + self.classes)

    def _windows(self, tokens: np.ndarray, owner: np.ndarray) -> Iterator[tuple]:
        """Window by window: inputs, targets and documents' starts, for the lanes that still run."""
        before = np.vstack([np.zeros((1, tokens.shape[1]), np.int32), tokens[:-1]])
        fresh = np.vstack([np.ones((1, tokens.shape[1]), bool), owner[1:] != owner[:-1]])
        for at in range(0, len(tokens), WINDOW):
            running = int((tokens[at] >= 0).sum())
            part = np.s_[at:at + WINDOW, :running]
            yield part, np.maximum(np.where(fresh[part], 0, before[part]), 0), tokens[part], fresh[part]

    def _forward(self, state: np.ndarray, inputs: np.ndarray, fresh: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """States after each step, (steps, hidden, lanes); ``state`` is that before the first."""
        h = self.hidden
        x = np.ascontiguousarray(self.weights["input"][inputs].transpose(0, 2, 1))
        own = np.ascontiguousarray(self.weights["state"].T)
        states = np.empty((len(inputs), h, inputs.shape[1]), np.float32)
        before, candidate = (np.empty_like(states), np.empty_like(states)) if keep is not None else (None, None)
        begins = fresh.any(axis=1)
        for t in range(len(inputs)):
            if begins[t]:
                state = np.where(fresh[t], np.float32(0), state)
            a = own @ state
            gates, new = x[t, :2 * h], x[t, 2 * h:]
            gates += a[:2 * h]
            gates *= 0.5  # the logistic function by way of tanh
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            if keep is not None:
                before[t], candidate[t] = state, a[2 * h:]
            new += gates[h:] * a[2 * h:]
            np.tanh(new, out=new)
            np.subtract(state, new, out=states[t])
            states[t] *= gates[:h]
            states[t] += new
            state = states[t]
        if keep is not None:
            keep.update(before=before, candidate=candidate, z=x[:, :h], r=x[:, h:2 * h], new=x[:, 2 * h:])
        return states

    def _outputs(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None):
        """Natural log probabilities of the targets and, if asked for, the gradient of their negative sum by state."""
        w = self.weights
        order = np.argsort(targets, kind="stable")  # by class too
        states, targets = states[order], targets[order]
        classes = self._class_of(targets)
        found = np.empty(len(targets), np.float32)
        back = None
        if gradient is not None:
            back = np.empty_like(states)
            gradient.update({k: np.zeros_like(w[k]) for k in ("class", "class_bias", "word", "word_bias")})
        bound = float((np.abs(w["class"]).sum(axis=0) + w["class_bias"]).max())
        for at in range(0, len(targets), ROWS):
            part = slice(at, at + ROWS)
            own, rows = classes[part], np.arange(len(classes[part]))
            x = states[part] @ w["class"]
            x += w["class_bias"]
            target = x[rows, own]
            total, log_total = _exp(x, bound)
            found[part] = target - log_total[:, 0]
            if gradient is not None:
                x /= total
                x[rows, own] -= 1
                gradient["class"] += states[part].T @ x
                gradient["class_bias"] += x.sum(axis=0)
                back[part] = x @ w["class"].T
        bound = float((np.abs(w["word"]).sum(axis=1) + w["word_bias"]).max())
        bounds = np.searchsorted(classes, np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[k], bounds[k + 1])
            own, rows = targets[part] - k * self.size, np.arange(bounds[k + 1] - bounds[k])
            x = states[part] @ w["word"][k]
            x += w["word_bias"][k]
            target = x[rows, own]
            total, log_total = _exp(x, bound)
            found[part] += target - log_total[:, 0]
            if gradient is not None:
                x /= total
                x[rows, own] -= 1
                gradient["word"][k], gradient["word_bias"][k] = states[part].T @ x, x.sum(axis=0)
                back[part] += x @ w["word"][k].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return found[place], None if back is None else back[place]

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Each document's natural log probability; the state is carried from window to window."""
        tokens, owner = lanes(documents)
        total = np.zeros(len(documents))
        state = np.zeros((self.hidden, tokens.shape[1]), np.float32)
        for part, inputs, targets, fresh in self._windows(tokens, owner):
            states = self._forward(state[:, :inputs.shape[1]], inputs, fresh)
            state = states[-1]
            real = targets >= 0
            found, _ = self._outputs(states.transpose(0, 2, 1)[real], targets[real])
            total += np.bincount(owner[part][real], found, minlength=len(documents))
        return total

    def train(self, documents: list[np.ndarray], rate: float = 0.02) -> None:
        """One pass of Adam steps, with gradients truncated at each window's start.

        Of the inputs' weights, a step changes those of the symbols it has read.
        """
        h = self.hidden
        width = sum(map(len, documents)) // (WINDOW * LEAST_STEPS)
        tokens, owner = even_lanes(documents, min(max(width, 16), TRAINED_LANES))
        state = np.zeros((h, tokens.shape[1]), np.float32)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, (_, inputs, targets, fresh) in enumerate(self._windows(tokens, owner), 1):
            kept: dict = {}
            states = self._forward(state[:, :inputs.shape[1]], inputs, fresh, kept)
            state = states[-1]
            real = targets >= 0
            gradient: dict = {}
            back = np.zeros((*inputs.shape, h), np.float32)
            back[real] = self._outputs(states.transpose(0, 2, 1)[real], targets[real], gradient)[1]
            back = np.ascontiguousarray(back.transpose(0, 2, 1))
            before, candidate, z, r, new = (kept[k] for k in ("before", "candidate", "z", "r", "new"))
            to_new = (1 - z) * (1 - new * new)
            to_r = candidate * r * (1 - r)
            to_z = (before - new) * z * (1 - z)
            carried = np.zeros_like(state)
            own = self.weights["state"]
            by_own = np.empty((len(inputs), 3 * h, inputs.shape[1]), np.float32)
            by_new = np.empty_like(back)
            for t in range(len(inputs) - 1, -1, -1):
                by_state = back[t]
                by_state += carried
                np.multiply(by_state, to_new[t], out=by_new[t])
                np.multiply(by_state, to_z[t], out=by_own[t, :h])
                np.multiply(by_new[t], to_r[t], out=by_own[t, h:2 * h])
                np.multiply(by_new[t], r[t], out=by_own[t, 2 * h:])
                carried = own @ by_own[t]
                by_state *= z[t]
                carried += by_state
                carried *= ~fresh[t]
            gradient["state"] = np.matmul(before, by_own.transpose(0, 2, 1)).sum(axis=0)
            by_own[:, 2 * h:] = by_new
            order = np.argsort(inputs, axis=None, kind="stable")
            read, starts = np.unique(inputs.ravel()[order], return_index=True)
            gradient["input"] = np.add.reduceat(by_own.transpose(0, 2, 1).reshape(-1, 3 * h)[order], starts)
            for name, g in gradient.items():
                at = read if name == "input" else slice(None)
                g /= max(int(real.sum()), 1)
                m, s = mean[name][at], square[name][at]
                m += 0.1 * (g - m)
                g *= g
                s += 0.01 * (g - s)
                mean[name][at], square[name][at] = m, s
                change = np.sqrt(s / (1 - 0.99 ** step))
                change += 1e-6
                np.divide(m, change, out=change)
                change *= rate / (1 - 0.9 ** step)
                self.weights[name][at] -= change
