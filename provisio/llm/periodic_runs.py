"""Periodic stretches of words, found with a dictionary of basic factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import with_results

SHORTEST = 12
_BATCH_BYTES = 4_000_000


def _codes(values: np.ndarray) -> np.ndarray:
    return pd.factorize(values)[0]


def factor_dictionary(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, numbers that name the factors of that length, one at each position.

    Two positions have the same number only if the same words follow them. A factor that occurs
    once, or would reach past the end, has the number -1. The list ends at the last length that has
    a repeated factor.
    """
    names, size = [words], 1
    while size < len(words):
        left, right = names[-1][:-size], names[-1][size:]
        at = np.flatnonzero((left >= 0) & (right >= 0))
        codes = _codes(left[at].astype(np.int64) * (int(names[-1].max(initial=0)) + 1) + right[at])
        repeated = np.bincount(codes, minlength=1)[codes] > 1
        if not repeated.any():
            break
        level = np.full(len(words), -1, dtype=np.int32)
        level[at[repeated]] = _codes(codes[repeated])
        names.append(level)
        size *= 2
    return names


def _proposed(names: np.ndarray, size: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``shortest`` to ``longest`` at which factors of ``size`` words recur.

    Occurrences of a factor at most half its length apart form an arithmetic progression, whose
    difference is the factor's own period. A longer period leads from any occurrence to the first
    one of a later progression, or from the last one to the last one of a later progression.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    near = (name[1:] == name[:-1]) & (at[1:] - at[:-1] <= size // 2)
    progression = np.append(0, np.cumsum(~near))
    first = np.flatnonzero(np.append(True, ~near))
    last = np.append(first[1:], len(at)) - 1
    starts, periods = [at[:-1][near]], [(at[1:] - at[:-1])[near]]
    ends = last[progression] == np.arange(len(at))
    member = np.arange(len(at))
    step = 1
    while len(member):
        member = member[progression[member] + step < len(first)]
        later = progression[member] + step
        distance = at[first[later]] - at[member]
        close = (name[first[later]] == name[member]) & (distance <= longest)
        member, later = member[close], later[close]
        starts.append(at[member])
        periods.append(distance[close])
        closing = ends[member]
        starts.append(at[member[closing]])
        periods.append(at[last[later[closing]]] - at[member[closing]])
        step += 1
    start, period = np.concatenate(starts), np.concatenate(periods)
    fits = (period >= shortest) & (period <= longest)
    return start[fits], period[fits]


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in ``words`` (numbers from 0), as rows of start, length and period, by start and period.

    A run has a smallest period, at least twice that length and at least ``shortest`` words, 12 or
    more, and no word next to it continues the period.
    """
    names = factor_dictionary(words)
    total = len(words)
    found = []
    # A run of 12 words or more repeats factors of four words, whatever its period.
    for level in range(2, len(names)):
        size = 1 << level
        start, period = _proposed(names[level], size, 1 if level == 2 else size, 2 * size - 1)
        # Of neighbouring positions with one period, the first stands for all: they lie in one run.
        order = np.sort(period * (total + 1) + start)
        order = order[np.append(True, np.diff(order) > 1)] if len(order) else order
        found.append(order)
    codes = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)
    period, start = np.divmod(codes, total + 1)
    end = start.copy()
    # No factor twice as long as the last ones recurs, so each length extends a stretch once at most.
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        same = end + period + size <= total
        same &= (name[end * same] >= 0) & (name[end * same] == name[(end + period) * same])
        end[same] += size
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        same = start >= size
        same &= (name[(start - size) * same] >= 0) & (name[(start - size) * same] == name[(start - size + period) * same])
        start[same] -= size
    length = end + period - start
    runs = np.column_stack([start, length, period])[length >= np.maximum(shortest, 2 * period)]
    # Multiples of a run's smallest period give the same stretch.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[str | None], shortest: int = SHORTEST) -> tuple[list[np.ndarray], list[str | None]]:
    """The runs of each text, and each text without their repetitions."""
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(words) for words in split])
    # A word that occurs once separates the texts, so that no run crosses from one to the next.
    stream = np.zeros(int(sizes.sum()) + len(texts), dtype=np.int64)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(stream), dtype=bool)
    inside[ends] = False
    flat = [word for words in split for word in words]
    kinds = _codes(np.array(flat, dtype=object)) if flat else np.empty(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = _codes(owner * (int(kinds.max(initial=0)) + 1) + kinds)
    stream[inside] = words
    stream[ends] = int(words.max(initial=-1)) + 1 + np.arange(len(texts))
    found = find_runs(stream, shortest)
    text_of = np.searchsorted(ends, found[:, 0])
    begins = ends - sizes
    change = np.zeros(len(stream) + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    dropped = np.cumsum(change) > 0
    found[:, 0] -= begins[text_of]
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    runs = [found[low:high] for low, high in zip(cuts, cuts[1:], strict=False)]
    collapsed = []
    for text, words, begin in zip(texts, split, begins.tolist(), strict=True):
        gone = dropped[begin : begin + len(words)]
        kept = [word for word, drop in zip(words, gone.tolist(), strict=True) if not drop] if gone.any() else words
        collapsed.append(None if text is None else b" ".join(kept).decode("utf-8"))
    return runs, collapsed


def periodic_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``runs``, the periodic stretches of each text, and ``collapsed``, the text without repetitions.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch of at least
    ``shortest`` words (12 or more) and two periods that no neighbouring word continues; ``runs``
    holds the start, length and smallest period of each, by start and then period. ``collapsed``
    has the words that come after the first period of no run, joined by single spaces.

    Each text is searched whole, and nothing is shuffled. A null text has no runs and stays null; a
    text without words becomes empty. Repeated rows and an empty table need no care. Columns of
    ``docs`` named like a result are replaced.
    """
    if shortest < SHORTEST:
        raise ValueError(f"runs are found from {SHORTEST} words on, not {shortest}")

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch.str.len().fillna(0).to_numpy(np.int64)
            groups = np.cumsum(sizes) // _BATCH_BYTES
            runs, collapsed = [], []
            for low, high in zip(*_bounds(groups), strict=True):
                found, texts = runs_of_texts(batch.iloc[low:high].tolist(), shortest)
                runs += found
                collapsed += texts
            yield pd.DataFrame({name: [r[:, column] for r in runs] for column, name in enumerate(("starts", "lengths", "periods"))}
                               | {"collapsed": pd.Series(collapsed, dtype=object)})

    rows = docs.select(F.struct("*").alias("row")).withColumn("found", search(F.col("row")[text]))
    spans = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return with_results(rows, "row", {"runs": spans, "collapsed": F.col("found.collapsed")})


def _bounds(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of equal numbers begins and ends."""
    begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.empty(0, dtype=np.int64)
    return begins, np.append(begins[1:], len(groups)) if len(groups) else begins
