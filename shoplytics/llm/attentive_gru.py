"""A small recurrent text classifier in numpy.

Each word enters as its own vector and as the mean of its character pairs'
vectors.  A gated recurrent network reads the words in both directions, an
attention layer weighs the positions, and a logistic unit judges the window.
"""

from __future__ import annotations

import numpy as np

_PAIRS = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def character_means(words: list[str], table: np.ndarray) -> np.ndarray:
    """Mean vector of each word's character pairs, the word's edges counting as spaces."""
    if not words:
        return np.zeros((0, table.shape[1]), table.dtype)
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    pairs = (codes[:-1] * 31 + codes[1:]) % _PAIRS
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return np.add.reduceat(table[pairs], np.cumsum(lengths) - lengths, 0) / lengths[:, None].astype(table.dtype)


class AttentiveGRU:
    """Scores windows of ``width`` words; all weights are in the dictionary ``p``."""

    def __init__(self, evidence: dict[str, float], width: int = 32, size: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.vocabulary = {w: i + 1 for i, w in enumerate(evidence)}  # 0 stands for all other words
        self.width, self.size = width, size

        def start(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else size)).astype(np.float32)

        words = 0.1 * draw.standard_normal((len(evidence) + 1, size)).astype(np.float32)
        words[0] = 0
        words[1:, 0] = np.fromiter(evidence.values(), np.float32, len(evidence))
        self.p = {"words": words, "pairs": 0.1 * draw.standard_normal((_PAIRS, size)).astype(np.float32)}
        for way in "fb":  # forwards, backwards
            self.p |= {f"W{way}": start(2 * size, 3 * size), f"U{way}": start(size, 3 * size), f"b{way}": np.zeros(3 * size, np.float32)}
        self.p |= {"attend": start(2 * size), "out": start(2 * size), "bias": np.zeros(1, np.float32)}

    def inputs(self, words: list[str]) -> np.ndarray:
        """Input vectors of distinct words."""
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        return np.concatenate([self.p["words"][known], character_means(words, self.p["pairs"])], 1)

    def _read(self, gates: np.ndarray, U: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step; ``gates`` is (steps, windows, 3 * size)."""
        k, h = self.size, np.zeros((gates.shape[1], self.size), gates.dtype)
        states = np.empty((len(gates), *h.shape), gates.dtype)
        for t, a in enumerate(gates):
            u = h @ U
            zr = _sigmoid(a[:, : 2 * k] + u[:, : 2 * k])
            z, r = zr[:, :k], zr[:, k:]
            n = np.tanh(a[:, 2 * k :] + r * u[:, 2 * k :])
            if keep is not None:
                keep.append((h, z, r, n, u[:, 2 * k :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _judge(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(real, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        summary = np.einsum("tn,tnk->nk", weight, states)
        return summary @ self.p["out"] + self.p["bias"], weight, summary

    def logits(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Judge windows given as rows of word numbers into ``vectors``; -1 marks places after a text's end."""
        steps = ids.T
        states = []
        for way, order in (("f", slice(None)), ("b", slice(None, None, -1))):
            table = np.concatenate([vectors @ self.p[f"W{way}"], np.zeros((1, 3 * self.size), np.float32)]) + self.p[f"b{way}"]
            states.append(self._read(table[steps[order]], self.p[f"U{way}"], None)[order])
        return self._judge(np.concatenate(states, 2), steps >= 0)[0]

    def gradients(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Mean log loss, its gradients by weight, and the gradient of each word's input vector."""
        steps, k, grads = ids.T, self.size, {}
        padded = np.concatenate([vectors, np.zeros((1, 2 * k), vectors.dtype)])
        x, states, kept = padded[steps], [], {}
        for way, order in (("f", slice(None)), ("b", slice(None, None, -1))):
            kept[way] = []
            states.append(self._read(x[order] @ self.p[f"W{way}"] + self.p[f"b{way}"], self.p[f"U{way}"], kept[way])[order])
        states = np.concatenate(states, 2)
        logit, weight, summary = self._judge(states, steps >= 0)
        chance = _sigmoid(logit)
        loss = -np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9))
        d = ((chance - labels) / len(labels)).astype(vectors.dtype)
        grads["out"], grads["bias"] = d @ summary, d.sum(keepdims=True)
        back = d[:, None] * self.p["out"]
        dw = np.einsum("tnk,nk->tn", states, back)
        de = weight * (dw - (weight * dw).sum(0))
        grads["attend"] = np.einsum("tn,tnk->k", de, states)
        dstates = weight[..., None] * back + de[..., None] * self.p["attend"]
        dx = np.zeros_like(x)
        for way, order, part in (("f", slice(None), slice(0, k)), ("b", slice(None, None, -1), slice(k, None))):
            U, dU, dh = self.p[f"U{way}"], np.zeros_like(self.p[f"U{way}"]), 0
            dgates = np.empty((*x.shape[:2], 3 * k), x.dtype)
            steps_back = dstates[order][..., part]
            for t in range(len(x) - 1, -1, -1):
                h, z, r, n, un = kept[way][t]
                dh = dh + steps_back[t]
                dn = dh * (1 - z) * (1 - n * n)
                du = np.concatenate([dh * (h - n) * z * (1 - z), dn * un * r * (1 - r), dn * r], 1)
                dgates[t] = np.concatenate([du[:, : 2 * k], dn], 1)
                dU += h.T @ du
                dh = dh * z + du @ U.T
            flat, xs = dgates.reshape(-1, 3 * k), x[order].reshape(-1, 2 * k)
            grads |= {f"W{way}": xs.T @ flat, f"U{way}": dU, f"b{way}": flat.sum(0)}
            dx[order] += dgates @ self.p[f"W{way}"].T
        dvectors = np.zeros_like(padded)
        np.add.at(dvectors, steps, dx)
        return float(loss), grads, dvectors[:-1]

    def fit(self, bags: list[list[list[str]]], labels: np.ndarray, steps: int = 600, batch: int = 128, seed: int = 0) -> None:
        """Learn from texts given as windows of words: a toxic text needs one toxic window, a clean one has none.

        In every round a text stands for itself by the window that scores
        highest so far; at first that is the one whose words speak most for it.
        """
        words = sorted({w for bag in bags for window in bag for w in window})
        number = {w: i for i, w in enumerate(words)}
        ids = np.full((sum(map(len, bags)), self.width), -1)
        for row, window in zip(ids, (w for bag in bags for w in bag)):
            row[: len(window)] = [number[w] for w in window]
        owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        first = np.searchsorted(owner, np.arange(len(bags)))
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        scores = np.append(self.p["words"][known, 0], 0)[ids].sum(1)
        draw, moments, step = np.random.default_rng(seed), {}, 0
        per_round = max(1, len(bags) // batch)
        while step < steps:
            order = np.lexsort((-scores, owner))
            best = order[first]
            for part in np.array_split(draw.permutation(len(bags)), per_round):
                used, at = np.unique(ids[best[part]], return_inverse=True)
                at = at.reshape(len(part), -1) - (used[0] == -1)
                used = used[used >= 0]
                chosen = [words[i] for i in used]
                _, grads, dvectors = self.gradients(self.inputs(chosen), at, labels[part])
                grads |= self._input_gradients(chosen, known[used], dvectors)
                step += 1
                for name, g in grads.items():
                    m, v = moments.setdefault(name, [np.zeros_like(g), np.zeros_like(g)])
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.p[name] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            vectors = self.inputs(words)
            scores = np.concatenate([self.logits(vectors, ids[a : a + 8192]) for a in range(0, len(ids), 8192)])

    def _input_gradients(self, words: list[str], known: np.ndarray, dvectors: np.ndarray) -> dict[str, np.ndarray]:
        dwords = np.zeros_like(self.p["words"])
        np.add.at(dwords, known, dvectors[:, : self.size])
        dwords[0] = 0
        codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        dpairs = np.zeros_like(self.p["pairs"])
        np.add.at(dpairs, (codes[:-1] * 31 + codes[1:]) % _PAIRS, np.repeat(dvectors[:, self.size :] / lengths[:, None], lengths, 0))
        return {"words": dwords, "pairs": dpairs}
