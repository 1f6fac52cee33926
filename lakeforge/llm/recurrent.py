"""A gated recurrent language model in numpy with a class-factored output.

The chance of a symbol is the chance of its class times that of the symbol
within the class, so a step computes two short softmaxes instead of one over
all symbols. A text starts from an empty state, after the symbol that closes
texts. Training reads a block of texts as parallel streams, with gradients cut
at each window's start; scoring carries a text's state to its end.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]

#: The symbol that closes every text.
CLOSE = 0


def new_parameters(counts: np.ndarray, hidden: int = 32, seed: int = 3) -> Parameters:
    """An untrained model of symbols 0, 1, ...: it gives exactly their relative frequencies.

    Symbols of like frequency share a class; ``order`` says where each stands
    among all classes, put one after the other. ``squares`` are the running
    squares of the gradients, which set each weight's step.
    """
    rng = np.random.default_rng(seed)
    symbols = len(counts)
    size = max(1, round(np.sqrt(symbols)))
    classes = -(-symbols // size)
    order = np.empty(symbols, np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(symbols)
    padded = np.zeros(classes * size)
    padded[order] = np.maximum(counts, 0.5)
    grid = padded.reshape(classes, size)
    with np.errstate(divide="ignore"):
        inner = np.maximum(np.log(grid / grid.sum(axis=1, keepdims=True)), -1e4)
    weights = {
        "inputs": rng.normal(0, 0.3, (symbols, 3 * hidden)),
        "states": rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden)),
        "gates": np.zeros(3 * hidden),
        "class_w": np.zeros((hidden, classes)),
        "class_b": np.log(grid.sum(axis=1) / grid.sum()),
        "word_w": np.zeros((classes, hidden, size)),
        "word_b": inner,
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    return weights | {f"squares_{k}": np.full_like(v, 1e-6) for k, v in weights.items()} | {"order": order}


class GatedModel:
    """Next-symbol model over ``parameters``, which training changes in place."""

    def __init__(self, parameters: Parameters) -> None:
        self.p = parameters
        self.hidden = len(parameters["states"])
        self.size = parameters["word_b"].shape[1]

    def _step(self, a: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """New states from what the symbols before bring in and the old states; also the gates, the candidates and their share of the old states."""
        n = self.hidden
        b = h @ self.p["states"]
        gates = a[:, : 2 * n] + b[:, : 2 * n]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        inner = b[:, 2 * n :]
        c = gates[:, n:] * inner
        c += a[:, 2 * n :]
        np.tanh(c, out=c)
        new = h - c
        new *= gates[:, :n]
        new += c
        return new, gates, c, inner

    @staticmethod
    def _softmax(logits: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log chance of the right column of each row, and all chances."""
        logits -= logits.max()
        chances = np.exp(logits)
        total = chances @ np.ones(chances.shape[1], np.float32)
        if total.min() < 1e-30:  # a row far below the largest value needs one of its own
            logits -= logits.max(axis=1, keepdims=True)
            chances = np.exp(logits)
            total = chances.sum(axis=1)
        found = logits[np.arange(len(right)), right] - np.log(total)
        chances /= total[:, None]
        return found, chances

    def _outputs(self, h: np.ndarray, y: np.ndarray, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Log chances of the symbols ``y`` after the states ``h``; with a ``rate``, learns them and gives what flows back to ``h``."""
        kind, place = np.divmod(self.p["order"][y], self.size)
        by_kind = np.argsort(kind, kind="stable")
        h, kind, place = h[by_kind], kind[by_kind], place[by_kind]
        rows, share = np.arange(len(y)), 1 / len(y)
        found, chances = self._softmax(h @ self.p["class_w"] + self.p["class_b"], kind)
        back = np.zeros_like(h)
        if rate:
            chances[rows, kind] -= 1
            back = chances @ self.p["class_w"].T
            self._learn("class_w", ..., h.T @ chances * share, rate)
            self._learn("class_b", ..., chances.sum(axis=0) * share, rate)
        bounds = np.flatnonzero(np.diff(kind, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            k, own = kind[low], h[low:high]
            inner, chances = self._softmax(own @ self.p["word_w"][k] + self.p["word_b"][k], place[low:high])
            found[low:high] += inner
            if rate:
                chances[rows[: high - low], place[low:high]] -= 1
                back[low:high] += chances @ self.p["word_w"][k].T
                self._learn("word_w", k, own.T @ chances * share, rate)
                self._learn("word_b", k, chances.sum(axis=0) * share, rate)
        log_chances, flow = np.empty_like(found), np.empty_like(back)
        log_chances[by_kind], flow[by_kind] = found, back
        return log_chances, flow

    def _learn(self, name: str, at, gradient: np.ndarray, rate: float) -> None:
        squares = self.p[f"squares_{name}"]
        squares[at] += gradient * gradient
        self.p[name][at] -= rate * gradient / np.sqrt(squares[at])

    def log_chances(self, symbols: np.ndarray, lengths: np.ndarray, together: int = 32_768) -> np.ndarray:
        """Natural log chance of every symbol of the texts that ``symbols`` holds one after the other.

        Texts run in lockstep, longest first, each from its first symbol to its
        end. About ``together`` chances are worked out at a time.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        steps = int(lengths[0]) if len(lengths) else 0
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
        result = np.empty(len(symbols))
        h, before = np.zeros((len(lengths), self.hidden), np.float32), np.full(len(lengths), CLOSE)
        states, places, held = [], [], 0
        for t in range(steps):
            n = active[t]
            h = self._step(self.p["inputs"][before[:n]] + self.p["gates"], h[:n])[0]
            states.append(h)
            places.append(starts[:n] + t)
            before = symbols[places[-1]]
            held += n
            if held >= together or t == steps - 1:
                at = np.concatenate(places)
                result[at] = self._outputs(np.concatenate(states), symbols[at])[0]
                states, places, held = [], [], 0
        return result

    def train(self, symbols: np.ndarray, streams: int = 384, window: int = 24, rate: float = 0.05) -> None:
        """One pass of truncated backpropagation over texts put one after the other, read as parallel streams."""
        streams = max(1, min(streams, len(symbols) // window))
        steps = -(-len(symbols) // streams)
        padded = np.append(symbols, np.full(steps * streams - len(symbols), CLOSE)).reshape(streams, steps).T
        before = np.vstack([np.full((1, streams), CLOSE), padded[:-1]])
        h = np.zeros((streams, self.hidden), np.float32)
        n = self.hidden
        for low in range(0, steps, window):
            read, go_on = before[low : low + window], (before[low : low + window] != CLOSE)[:, :, None].astype(np.float32)
            brought = self.p["inputs"][read] + self.p["gates"]
            old, states = np.empty((2, len(read), streams, n), np.float32)
            tape = []
            for t in range(len(read)):
                np.multiply(h, go_on[t], out=old[t])
                h, *kept = self._step(brought[t], old[t])
                states[t] = h
                tape.append(kept)
            _, back = self._outputs(states.reshape(-1, n), padded[low : low + window].ravel(), rate)
            back = back.reshape(states.shape)
            carried = np.zeros((streams, n), np.float32)
            # What flows back to the symbols' part of a step, and to the old states' part of it.
            outer, inner = np.empty((2, len(read), streams, 3 * n), np.float32)
            for t in range(len(read) - 1, -1, -1):
                gates, c, own = tape[t]
                z, r = gates[:, :n], gates[:, n:]
                d = back[t] + carried
                dc = d * (1 - z) * (1 - c * c)
                outer[t, :, :n] = d * (old[t] - c) * z * (1 - z)
                outer[t, :, n : 2 * n] = dc * own * r * (1 - r)
                outer[t, :, 2 * n :] = dc
                inner[t, :, : 2 * n] = outer[t, :, : 2 * n]
                np.multiply(dc, r, out=inner[t, :, 2 * n :])
                carried = (d * z + inner[t] @ self.p["states"].T) * go_on[t]
            share = np.float32(1 / read.size)
            flows = outer.reshape(-1, 3 * n) * share
            self._learn("states", ..., old.reshape(-1, n).T @ inner.reshape(-1, 3 * n) * share, rate)
            self._learn("gates", ..., flows.sum(axis=0), rate)
            # Only the rows of symbols that occur change, so a step's cost doesn't grow with their number.
            by_symbol = np.argsort(read, axis=None, kind="stable")
            rows, first = np.unique(read.ravel()[by_symbol], return_index=True)
            self._learn("inputs", rows, np.add.reduceat(flows[by_symbol], first), rate)
