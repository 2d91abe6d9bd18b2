"""Probabilistic automata of credential formats, inferred from examples.

The examples form a prefix tree with counts.  States whose futures look alike,
by a bound on how far observed shares may differ by chance, are merged until
none are left to merge; merging folds the tree into loops.
"""

from __future__ import annotations

import math

# Characters of one class are interchangeable in random credentials; others stand for themselves.
_CLASSES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"),
            **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z")}
_SIZES = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
_END = ""


class CredentialAutomaton:
    """Learned with ``infer``; ``score`` is the mean log2 likelihood of a symbol, per character."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.shortest = self.longest = 0
        self.moves: list[dict[str, tuple[int, float]]] = []

    @classmethod
    def infer(cls, examples: list[str], alpha: float = 0.001) -> CredentialAutomaton:
        self = cls()
        self.shortest, self.longest = min(map(len, examples), default=0), max(map(len, examples), default=0)
        for text in examples:
            state = 0
            for c in text:
                symbol = _CLASSES.get(c, c)
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][symbol]
            self.count[state][_END] = self.count[state].get(_END, 0) + 1
        settled, open_ = [0], list(self.next[0].values())
        while open_:
            state = open_.pop(0)
            for other in settled:
                if self._alike(other, state, alpha):
                    for moves in (self.next[s] for s in settled):
                        for symbol, to in moves.items():
                            if to == state:
                                moves[symbol] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
            known = set(settled)
            open_ = list(dict.fromkeys(to for s in settled for to in self.next[s].values() if to not in known))
        for count, to in zip(self.count, self.next):
            total = sum(count.values())
            self.moves.append({s: (to.get(s, 0), math.log2(n / total / _SIZES.get(s, 1))) for s, n in count.items()})
        return self

    def _alike(self, a: int, b: int, alpha: float) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a].get(s, 0) / n - self.count[b].get(s, 0) / m) > bound for s in {*self.count[a], *self.count[b]}):
                return False
            pending += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        pending = [(into, state)]
        while pending:
            into, state = pending.pop()
            for symbol, n in self.count[state].items():
                self.count[into][symbol] = self.count[into].get(symbol, 0) + n
            for symbol, to in self.next[state].items():
                if symbol in self.next[into]:
                    pending.append((self.next[into][symbol], to))
                else:
                    self.next[into][symbol] = to

    def score(self, text: str) -> float:
        """Higher for texts of a learned format; minus infinity where no path exists or the text is shorter than all examples."""
        if len(text) < self.shortest:
            return -math.inf
        state, total = 0, 0.0
        for c in text:
            move = self.moves[state].get(_CLASSES.get(c, c))
            if not move:
                return -math.inf
            state = move[0]
            total += move[1]
        end = self.moves[state].get(_END)
        return (total + end[1]) / (len(text) + 1) if end else -math.inf

    def last_end(self, text: str, start: int, ends: set[int], least: float) -> int:
        """The last of ``ends`` up to which the text from ``start`` scores ``least``, or -1; no further than the longest example."""
        state, total, found = 0, 0.0, -1
        for at in range(start, min(len(text), start + self.longest)):
            move = self.moves[state].get(_CLASSES.get(text[at], text[at]))
            if not move:
                break
            state = move[0]
            total += move[1]
            if at + 1 in ends and at + 1 - start >= self.shortest and _END in self.moves[state] and total + self.moves[state][_END][1] >= least * (at + 2 - start):
                found = at + 1
        return found
