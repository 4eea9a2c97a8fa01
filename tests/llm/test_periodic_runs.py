"""Runs of repeated words against a search of every period."""

import random
import re

import numpy as np

from tabloom.llm import periodic_runs


def all_runs(words, min_words, min_repeats=3):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i:j + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_words, min_repeats * period) and not shorter:
                found.append((i, len(run), period))
            i = max(i + 1, j)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw, letters, size):
    words = []
    while len(words) < size:
        part = draw.choices(letters, k=draw.randint(1, 15))
        words += part * draw.choice([1, 1, 2, 5]) + part[:draw.randrange(len(part) + 1)]
    return words


def test_runs_equal_an_exhaustive_search():
    draw = random.Random(2)
    for _ in range(800):
        words = repetitive(draw, range(draw.choice([1, 2, 3, 5])), draw.randint(0, 150))
        least = draw.choice([2, 6, 9, 24, 33])
        found = periodic_runs.find_runs(np.array(words, np.int32), least, 3)
        assert [tuple(run) for run in found.tolist()] == all_runs(words, least)


def test_runs_of_documents(spark, odd_docs):
    draw = random.Random(3)
    planted = [(1000 + i, " ".join(repetitive(draw, "a b é cc".split(), 200)), None, None, 1, "x") for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame(planted, odd_docs.schema)).withColumnRenamed("node", "runs")
    out = periodic_runs.mark_runs(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(out) == docs.count() and sum(len(r["runs"]) for r in out) > 40
    for r in out:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "") if r["doc_id"] is not None else r["text"].split()
        if len(words) > 1000:
            continue
        runs = all_runs(words, 24)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["n_words"] == len(words) and [tuple(run) for run in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0


def test_blocks_of_documents_do_not_change_the_runs(spark, monkeypatch):
    text = "one " + "two three four " * 12
    docs = spark.createDataFrame([(i, text if i % 2 else "") for i in range(50)], "doc_id int, text string").coalesce(1)
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", 10)
    assert {tuple(map(tuple, r["runs"])) for r in periodic_runs.mark_runs(docs).collect()} == {(), ((1, 36, 3),)}
