"""Periodic runs against a search through all periods, on words made up for the tests."""

import numpy as np

from provisio.llm.periodic_runs import periodic_runs, runs_of_texts


def all_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    """Random words, and repeated passages with changed words in them, of few different words."""
    for _ in range(400):
        kinds = int(rng.integers(1, 5))
        yield rng.integers(0, kinds, int(rng.integers(0, 60)))
        passage = np.tile(rng.integers(0, kinds, int(rng.integers(1, 20))), 9)[: int(rng.integers(1, 120))]
        passage[rng.integers(0, len(passage), 2)] = rng.integers(0, kinds, 2)
        yield passage
        yield np.tile(np.concatenate([np.tile(rng.integers(0, kinds, int(rng.integers(1, 6))), int(rng.integers(1, 8))) for _ in range(3)]), 2)
    short, long = [0], [0, 1]
    while len(long) < 300:
        short, long = long, long + short
    yield np.array(long)


def test_runs_match_a_search_through_all_periods():
    words = [list(map(str, found)) for found in made_up_words(np.random.default_rng(0))]
    runs, collapsed = runs_of_texts([" ".join(found) for found in words])
    for found, text, own in zip(runs, collapsed, words, strict=True):
        wanted = all_runs(own)
        assert list(map(tuple, found.tolist())) == wanted
        dropped = {at for start, length, period in wanted for at in range(start + period, start + length)}
        assert text == " ".join(word for at, word in enumerate(own) if at not in dropped)
    assert sum(map(len, runs)) > 1000


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a b " * 50_000, "x" * 100_000, "a\x1cb c " * 12, "one two three", "one two three", "a b " * 6 + "c " * 12]
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs(docs.union(docs.limit(1))).collect()}
    runs = {i: [tuple(run) for run in r["runs"]] for i, r in rows.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [(0, 100_000, 2)], 4: [], 5: [(0, 12, 1)], 6: [], 7: [], 8: [(0, 12, 2), (12, 12, 1)]}
    assert [rows[i]["collapsed"] for i in range(4)] == [None, "", "", "a b"] and rows[8]["collapsed"] == "a b c"
    assert periodic_runs(docs.limit(0)).count() == 0
