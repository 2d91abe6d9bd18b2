"""Conversation repair against all edits of short conversations, and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from shoplytics.llm.conversation_repair import edited_messages, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, kind int, moves string"
WHOLE = re.compile(r"(s?(ua)+)?")
COST = {"D": 2, "I": 5, "K": 0, "R": 1}


@lru_cache(None)
def _best_edits(rows: tuple, inserts: int = 3) -> tuple:
    """The cheapest edits by trying all of them, with up to three inserts: cost, letters, messages."""

    def tries(at, left):
        if left:
            for cost, letters, out in tries(at, left - 1):
                for name in ("user", "assistant"):
                    yield cost + COST["I"], "I" + letters, ((name, ""), *out)
        if at == len(rows):
            if not left:
                yield 0, "", ()
            return
        role, text, fault = rows[at]
        more = 5 * (fault == "truncated")
        for rest in range(left + 1) if not left else [left]:
            for cost, letters, out in tries(at + 1, rest):
                yield cost + COST["D"], "D" + letters, out
                if fault not in ("blank", "duplicate"):
                    yield cost + more, "K" + letters, ((role, text), *out)
                    for name in ("user", "assistant"):
                        yield cost + COST["R"] + more, "R" + letters, ((name, text), *out)

    found = (t for left in range(inserts + 1) for t in tries(0, left))
    return min(t for t in found if WHOLE.fullmatch("".join(role[:1] for role, _ in t[2])))


def _expected(conv_id, rows):
    rows = sorted(((t is not None, t or 0), r or " ", " " if x is None else x) for t, r, x in rows)
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        judged.append((role, text, fault))
    turns = {t for (known, t), _, _ in rows if known}
    cost, letters, out = _best_edits(tuple(judged))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def test_equals_the_best_of_all_edits(spark):
    # The messages are made up for the test.
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "And then", " ", "", None, "Why? ", "Fine.\n", "é."]
    conversations = {}
    for conv_id in range(120):
        n = draw.choice([1, 2, 3, 4, 5])
        conversations[conv_id] = [
            (draw.choice([None, 0, 1, 2, 3, 4, 7, 9]), draw.choices(roles, [5, 5, 1, 1, 1])[0], draw.choices(texts, [9, 9, 6, 1, 1, 1, 6, 6, 6])[0])
            for _ in range(n)
        ]
    rows = [(c, *row, 5, "x") for c, found in conversations.items() for row in found]
    draw.shuffle(rows)
    got = repair_report(edited_messages(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(map(tuple, got)) == [_expected(c, found) for c, found in conversations.items()]


def test_a_long_conversation_passes_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(1, t, ("user", "assistant")[t % 2], f"Made-up turn {t}.", 0, "") for t in range(2001) if t != 1000]
        edited = edited_messages(spark.createDataFrame(rows, SCHEMA).repartition(5))
        report = repair_report(edited).first()
        # Turn 1000 of the user is missing: between two answers one has to go; the last question has no answer.
        assert (report.gaps, report.illegal, report.cost) == (1, 1, 4)
        assert report.audit == "K" * 999 + "D" + "K" * 999 + "D"
        kept = [r.role for r in edited.collect() if r.edit != "D"]
        assert kept == ["user", "assistant"] * 999
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lost_rows_null_ids_and_an_empty_table(spark):
    assert repair_report(edited_messages(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(None, 0, "user", "Hi.", 1, ""), (None, 1, "assistant", "Hello.", 0, ""), (4, None, "user", "Gone.", 1, "")]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = repair_report(edited_messages(messages, messages["kind"] == 1)).orderBy("conv_id").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [(r.conv_id, r.cost, r.audit) for r in got] == [(None, 2, "D"), (4, 0, "")]
    assert [r.repaired_sha256 for r in got] == [empty, empty]
