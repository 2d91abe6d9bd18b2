"""Secret spans; all credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import time

from shoplytics.llm.credential_grammar import CredentialAutomaton
from shoplytics.llm.secret_spans import format_spans, pattern_spans, secret_spans


def plain_spans(text):
    kinds = [
        ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16),
    ]
    found = [(m.start(g), n, m.end(g), k) for n, (k, p, g, least) in enumerate(kinds) for m in re.finditer(p, text) if len(m[g]) >= least]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_patterns_match_plain_search():
    draw = random.Random(7)
    parts = ["token", "API_KEY", "apikey", "=", ": ", '"', "AKIA", "ABCDEFGH12", "0123456789abcdef", "fade", " ", "é", "pass", "word", "x", "Secret"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert pattern_spans(text) == plain_spans(text)


def test_either_case_of_a_letter_counts_beyond_ascii():
    draw = random.Random(8)
    parts = ["to\u212aen", "\u017fecret", "AP\u0131_KEY", "ap\u0130key", "pa\u017f\u017fwd", "=", ":", "abcdef", "K1\u212a2", "\u017f", "0123456789abcdef", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(9)))
        assert pattern_spans(text) == plain_spans(text)
    assert pattern_spans("to\u212aen=abcdefghijkl") == [("assign", 6, 18)]


def test_automaton_learns_a_format():
    draw = random.Random(1)
    make = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    automaton = CredentialAutomaton.infer([make() for _ in range(500)])
    assert len({id(m) for m in automaton.next}) and automaton.score(make()) > automaton.score("a" * 3)
    assert automaton.score("Hello-world") == float("-inf")


def test_learned_formats_add_spans(spark):
    draw = random.Random(5)
    key = lambda: "pk-" + "".join(draw.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=24))
    rows = [(i, f'some words token = "{key()}" and more', 1) for i in range(200)]
    lone = f"found {key()} lying in extraordinarily-long2 words"
    rows += [(900, lone, 1), (901, None, 1), (902, "", 1), (None, "é token: abcdefghijkl", 1), (903, "plain words " * 9000, 1)]
    got = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()}
    assert len(got) == len(rows)
    assert got[900].base_spans == "" and got[900].spans == "format:6:33"
    assert got[None].spans == "assign:9:21" and got[901].spans == got[902].spans == got[903].spans == ""
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_candidates_in_all_surroundings():
    draw = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["pk-" + "".join(draw.choices(letters + "0123456789" * (n % 2), k=24)) + ".v" for n in range(400)]
    automaton = CredentialAutomaton.infer(keys[:300])
    formats = [(automaton, min(map(automaton.score, keys[300:])))]
    for key in (keys[300], keys[301]):
        for before, after in (("", ""), ("auth=", ""), ("see:", ". And"), ("https://a.example/x/", "/y"), ("a=b&c=", "&d")):
            text = f"{before}{key}{after}"
            assert format_spans(text, formats, []) == [("format", len(before), len(before) + len(key))], text
    short = ("hex", 5, 9)
    assert format_spans(keys[300], formats, [short]) and not format_spans(keys[300], formats, [("assign", 0, len(keys[300]))])


def test_time_grows_with_the_number_of_secrets_not_its_square():
    draw = random.Random(9)
    hashes = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(24_000)]
    formats = [(CredentialAutomaton.infer(hashes[:300]), -9.0)]

    def seconds(n):
        text = "".join(f"{h}  file-name-{i}.bin\n" for i, h in enumerate(hashes[:n]))
        times = []
        for _ in range(3):
            start = time.process_time()
            spans = pattern_spans(text)
            format_spans(text, formats, spans)
            times.append(time.process_time() - start)
        assert len(spans) == n
        return min(times)

    assert seconds(24_000) < 4 * seconds(12_000)
