"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Trained from texts with labelled spans. Tag 0 is plain text, tag k the k-th kind of span.
"""

from __future__ import annotations

import numpy as np

PLAIN = 128  # code of all letters beyond ASCII
OTHER = 129  # code of all other characters beyond ASCII
CODES = 130


def encode(text: str, length: int) -> np.ndarray:
    """Character codes, padded with spaces."""
    points = np.frombuffer(text.ljust(length)[:length].encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, points, np.where(points < 0x2000, PLAIN, OTHER)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Weights by name; ``f`` and ``b`` mark the forward and the backward LSTM."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, kinds + 1
        self.w = {"out": draw.normal(0, 0.2, (2 * hidden, self.tags)), "bias": np.zeros(self.tags), "step": np.zeros((self.tags, self.tags))}
        for way in "fb":
            self.w["in" + way] = draw.normal(0, 0.3, (CODES, 4 * hidden))
            self.w["in" + way][:, hidden : 2 * hidden] += 1  # remember by default
            self.w["re" + way] = draw.normal(0, 0.25, (hidden, 4 * hidden))
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _read(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (length, batch, hidden) of one LSTM; ``keep`` collects what training needs."""
        n, h = codes.shape[0], self.hidden
        state = memory = np.zeros((n, h), np.float32)
        out = np.empty((codes.shape[1], n, h), np.float32)
        for t in range(codes.shape[1]) if way == "f" else reversed(range(codes.shape[1])):
            z = self.w["in" + way][codes[:, t]] + state @ self.w["re" + way]
            gates, new = sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            past = state, memory
            memory = gates[:, h : 2 * h] * memory + gates[:, :h] * new
            bent = np.tanh(memory)
            state = out[t] = gates[:, 2 * h :] * bent
            if keep is not None:
                keep.append((t, gates, new, bent, *past))
        return out

    def scores(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores (length, batch, tags)."""
        ways = [self._read(codes, way, None if keep is None else keep.setdefault(way, [])) for way in "fb"]
        both = np.concatenate(ways, axis=2)
        if keep is not None:
            keep["both"] = both
        return both @ self.w["out"] + self.w["bias"]

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags (batch, length), and by how much each beats plain text at its place."""
        scores = self.scores(codes)
        best, back = scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + self.w["step"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + row
        tags = np.empty(codes.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        every = np.arange(len(codes))
        for t in reversed(range(len(back))):
            tags[:, t] = back[t][every, tags[:, t + 1]]
        gain = np.take_along_axis(scores, tags.T[:, :, None], 2)[:, :, 0] - scores[:, :, 0]
        return tags, gain.T

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        keep: dict = {}
        scores = self.scores(codes, keep).astype(np.float64)
        step, length, n, h = self.w["step"].astype(np.float64), *scores.shape[:2], self.hidden
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in reversed(range(length - 1)):
            behind[t] = log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        error = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        error[np.arange(length)[:, None], np.arange(n), tags.T] -= 1
        error = (error / n).astype(np.float32)
        out = {"step": pairs / n, "bias": error.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", keep["both"], error)}
        from_out = error @ self.w["out"].T
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            again, into = np.zeros_like(self.w["re" + way]), np.zeros_like(self.w["in" + way])
            reached = np.empty((length, n, 4 * h), np.float32)
            d_state = d_memory = np.zeros((n, h), np.float32)
            for t, gates, new, bent, state, memory in reversed(keep[way]):
                d_state = d_state + from_out[t][:, part]
                d_memory = d_memory + d_state * gates[:, 2 * h :] * (1 - bent**2)
                d_gates = np.concatenate([d_memory * new, d_memory * memory, d_state * bent], axis=1) * gates * (1 - gates)
                d = reached[t] = np.concatenate([d_gates, d_memory * gates[:, :h] * (1 - new**2)], axis=1)
                again += state.T @ d
                d_state, d_memory = d @ self.w["re" + way].T, d_memory * gates[:, h : 2 * h]
            flat = codes.T.ravel()
            order = np.argsort(flat, kind="stable")
            seen, first = np.unique(flat[order], return_index=True)
            into[seen] = np.add.reduceat(reached.reshape(-1, 4 * h)[order], first)
            out["in" + way], out["re" + way] = into, again
        return out

    def train(self, codes: np.ndarray, tags: np.ndarray, rounds: int = 6, batch: int = 150, rate: float = 0.04, seed: int = 2) -> SpanTagger:
        """Fit to windows of one length with Adam; the rate falls to zero over the rounds."""
        draw, steps = np.random.default_rng(seed), rounds * -(-len(codes) // batch)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        done = 0
        for _ in range(rounds):
            order = draw.permutation(len(codes))
            for start in range(0, len(codes), batch):
                own = order[start : start + batch]
                done += 1
                for k, g in self.gradients(codes[own], tags[own]).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**done) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-6)
                    self.w[k] = (self.w[k] - rate * (1 - done / (steps + 1)) * change).astype(np.float32)
        return self
