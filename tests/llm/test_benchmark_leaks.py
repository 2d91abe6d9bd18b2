"""Benchmark questions, as they are and with other values, in built documents."""

from __future__ import annotations

import random

from shoplytics.llm.benchmark_leaks import leaks, without_leaks

ITEMS = [
    (1, "A train leaves the old town with Anna on board and travels 120 km in 2 hours. How far does Anna travel in 5 hours?"),
    (2, "Which of the listed metals melts at the lowest temperature when heated slowly in an open pan?"),
    (3, None), (4, "too short"), (2, "Which of the listed metals melts at the lowest temperature when heated slowly in an open pan?"),
]


def test_variants_are_caught_and_clean_documents_stay(spark):
    draw = random.Random(2)
    words = "which of the metals travels far when heated in town with hours and 7 km or 9 kg".split()
    filler = lambda n: " ".join(draw.choices(words, k=n))
    texts = {
        10: ITEMS[0][1],
        11: f"{filler(300)}. {ITEMS[0][1]} {filler(3000)}",
        12: ITEMS[0][1].replace("Anna", "Bertil").replace("120", "95.5").replace("km", "miles").replace("2 h", "3 h").replace("5 h", "8 h"),
        13: f"{filler(20)}\n{ITEMS[1][1].lower()}\n{filler(20)}",
        20: ITEMS[0][1].split("How")[0],
        21: filler(20000), 22: None, 23: "", 24: filler(4),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, texts[13], "x"), (10, texts[10], "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()}
    assert got == {(10, 1), (11, 1), (12, 1), (13, 2), (None, 2)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [20, 21, 22, 23, 24]


def test_inconsistent_values_and_empty_tables(spark):
    item = "Take 3 apples and 4 pears then 3 plums and 4 figs then 3 nuts and 4 dates then 3 limes"
    numbers = iter(range(50, 90))
    mixed = " ".join(str(next(numbers)) if w.isdigit() else w for w in item.split())
    docs = spark.createDataFrame([(1, item.replace("3", "8")), (2, mixed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in leaks(docs, benchmark).collect()] == [1]
    assert leaks(docs.limit(0), benchmark).count() == 0 and without_leaks(docs, benchmark.limit(0)).count() == 2


def test_copies_with_runs_of_numbers_are_caught(spark):
    items = [
        (1, "Find the median of the numbers 3, 5, 3, 7, 5, 3, 9, 5, 7, 3, 5"),
        (2, "What is the sum of 2 + 2 + 3 + 2 + 3 + 4 + 2 + 5 ?"),
        (3, "Which number comes next: 1, 2, 1, 3, 1, 2, 1, 4, 1, 2, 1, 3, 1, 2, 1"),
    ]
    texts = [(i, f"some words before it. {text} and after it") for i, text in items]
    texts.append((4, ITEMS[0][1].replace("the old", "the very old")))
    other = iter(range(50, 90))
    texts.append((5, " ".join(f"{next(other)}," if w[0].isdigit() else w for w in items[0][1].split())))
    items.append((4, ITEMS[0][1]))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.consistency for r in leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [got.get((i, i)) for i in (1, 2, 3)] == [1.0, 1.0, 1.0]
    assert (4, 4) in got and (5, 1) not in got


def test_copies_in_other_letter_case_are_caught(spark):
    german = "Nachdem der Bauer, die Magd und der Knecht im Herbst das Korn in die Scheune brachten, wie viele Säcke trug der Knecht?"
    items = [ITEMS[0], (5, german), (6, "the old town sends anna and bertil out to count all boats in the harbour")]
    texts = [(1, ITEMS[0][1].lower()), (2, ITEMS[0][1].upper()), (3, ITEMS[0][1].title()), (4, german.lower()), (5, items[2][1].replace("anna and bertil", "Anna and Bertil"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0), (4, 5, 1.0), (5, 6, 1.0)]
