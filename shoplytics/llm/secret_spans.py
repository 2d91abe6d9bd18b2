"""Secrets in documents: fixed patterns, and strings that look like known credentials.

What the patterns find labels examples of each credential format.  Automata
inferred from them then score every other candidate string, which finds
credentials of the same formats that stand without a telling name or in other
surroundings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.credential_grammar import CredentialAutomaton
from shoplytics.llm.tables import text_of

# Kind, pattern, group that holds the secret, and its least length, in the order in which spans are listed.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
# Long runs of hexadecimal digits; looks only where one can start.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_NAMES = ("passw", "secret", "token", "api")
# Characters that assigned values may hold, and those at which one can start or end within a run of them.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_PARTING = re.compile(r"[=/.]")
_LEAST = 12
_KINDS = {kind: n for n, (kind, *_) in enumerate(PATTERNS)} | {"format": len(PATTERNS)}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the fixed patterns' secrets, by start and then kind."""
    found = []
    # Either case of a letter counts in an assignment, so also the Kelvin sign, the long s and the dotless i.
    lower = text.casefold().replace("ı", "i")
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(n in lower for n in _NAMES) or kind == "access" and "AKIA" not in text:
            continue
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((kind, match.start(group), match.end(group)))
    return sorted(found, key=lambda s: (s[1], _KINDS[s[0]], s[2]))


def learn_formats(rows: DataFrame, examples: int = 3000, longest: int = 200) -> list[tuple[CredentialAutomaton, float]]:
    """An automaton for each kind of secret with its lowest accepted score, from up to ``examples`` distinct secrets a kind of at most ``longest`` characters."""

    def secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(kind, text[a:b]) for text in batch["text"].to_pylist() for kind, a, b in pattern_spans(text) if b - a <= longest]
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], pa.string()) for n in (0, 1)], names=["kind", "secret"])

    labelled = rows.select("text").mapInArrow(secrets, "kind string, secret string").distinct().persist()
    formats = []
    for kind, *_ in PATTERNS:
        known = [r["secret"] for r in labelled.filter(F.col("kind") == kind).orderBy(F.xxhash64("secret")).limit(examples).collect()]
        # A fifth of the examples sets the threshold and takes no part in learning.
        held, used = known[::5], [s for n, s in enumerate(known) if n % 5]
        if len(used) >= 20:
            automaton = CredentialAutomaton.infer(used)
            scores = sorted(x for x in map(automaton.score, held) if x > -math.inf)
            if scores:
                formats.append((automaton, scores[len(scores) // 20]))
    labelled.unpersist()
    return formats


def format_spans(text: str, formats: list[tuple[CredentialAutomaton, float]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further strings that one of the formats accepts, apart from those within one ``taken``.

    Every run of value characters is scored whole, and else its parts between
    any two of ``=``, ``/`` and ``.``, the longest accepted first.  A part is no
    longer than the longest example of the format.  ``taken`` is in order of start.
    """
    # A stretch lies within a taken span if one that starts no later ends no earlier.
    starts = [a for _, a, _ in taken]
    furthest = list(accumulate((b for *_, b in taken), max))

    def is_taken(begin: int, end: int) -> bool:
        n = bisect_right(starts, begin)
        return n > 0 and furthest[n - 1] >= end

    found = []
    for match in _CANDIDATE.finditer(text) if formats else ():
        run, begin = match[0], match.start()
        if is_taken(begin, match.end()):
            continue
        if any(f.score(run) >= least for f, least in formats):
            found.append(("format", begin, match.end()))
            continue
        parting = [m.start() for m in _PARTING.finditer(run)]
        if not parting:
            continue
        ends, done = {*parting, len(run)}, 0
        for start in (0, *(n + 1 for n in parting)):
            if start < done or len(run) - start < _LEAST:
                continue
            end = max(f.last_end(run, start, ends, least) for f, least in formats)
            if end - start >= _LEAST and not is_taken(begin + start, begin + end):
                found.append(("format", begin + start, begin + end))
                done = end
    return found


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_spans, spans`` of every row of ``docs``.

    Spans are ``kind:start:end`` in code points, the end exclusive, joined by
    commas; ``base_spans`` are those of the fixed patterns and ``spans`` has the
    learned ones too.  The span of an assignment is the value assigned.  Null and
    empty texts have none; with too few secrets to learn from nothing is added.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    formats = learn_formats(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = [pattern_spans(t) for t in batch["text"].to_pylist()]
            every = [
                sorted(b + format_spans(t, formats, b), key=lambda s: (s[1], _KINDS[s[0]])) for t, b in zip(batch["text"].to_pylist(), base)
            ]
            counts = [pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind, *_ in PATTERNS]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(map(_listed, base), pa.string()), pa.array(map(_listed, every), pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"],
            )

    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")
