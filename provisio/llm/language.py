"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import with_results

UNDETERMINED = "und"
_FEATURES = 1 << 16
_BLOCK = 1 << 20
_not_letters = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability`` has a row for each hashed n-gram and a column for each language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray


def ngrams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed character 1- to 3-grams of the words of ``texts``, in blocks of bounded size.

    Each block has the places of the texts, in rising order, and their n-grams: the rows and columns
    of a sparse matrix of counts. A text without letters has none.
    """
    waiting, first, size = [], 0, 0
    for number, text in enumerate(texts, 1):
        letters = _not_letters.sub(" ", (text or "").lower()).strip()
        waiting.append(f" {letters} " if any(map(str.isalpha, letters)) else "")
        size += len(waiting[-1])
        if size >= _BLOCK or number == len(texts):
            yield from _hashed(waiting, first)
            waiting, first, size = [], number, 0


def _hashed(texts: list[str], first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype="<u4")
    owners = np.repeat(np.arange(first, first + len(texts)), [len(text) for text in texts])
    for low in range(0, len(codes), _BLOCK):
        one = codes[low : low + _BLOCK + 2]
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
        for more, grams in enumerate((one[:_BLOCK], two[:_BLOCK], three[:_BLOCK])):
            owner = owners[low : low + len(grams)]
            inside = owner == owners[low + more : low + more + len(grams)]
            yield owner[inside], (grams[inside] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 5000) -> LanguageModel:
    """Learn from rows with a language and a text.

    ``rows_per_language`` bounds the sample: about so many rows of each language are drawn at
    random, all where there are fewer. Without any such row the model knows no language.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    drawn = labelled.sampleBy("lang", {name: min(1.0, rows_per_language / n) for name, n in sizes.items()}, seed=1)

    languages = tuple(sorted(sizes))
    place = {name: i for i, name in enumerate(languages)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(languages) * _FEATURES, dtype=np.int64)
        for batch in batches:
            first = batch["lang"].map(place).to_numpy(np.int64) * _FEATURES
            for owners, grams in ngrams(batch["text"]):
                totals += np.bincount(first[owners] + grams, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"lang": used // _FEATURES, "gram": used % _FEATURES, "n": totals[used]})

    counts = np.ones((_FEATURES, len(languages)))
    found = drawn.mapInPandas(counted, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # At most one row for each n-gram bucket and language: the size of the model.
    table = found.toPandas()
    np.add.at(counts, (table["gram"].to_numpy(int), table["lang"].to_numpy(int)), table["n"].to_numpy(float))
    prior = np.log(np.array([sizes[name] for name in languages], dtype=float) / max(1, sum(sizes.values())))
    return LanguageModel(languages, prior, np.asfortranarray(np.log(counts / counts.sum(axis=0))))


def predict_languages(model: LanguageModel, texts: Sequence[str | None]) -> pd.DataFrame:
    """``lang``, the likeliest language of each whole text, and ``score``, its posterior probability.

    The sparse counts of all texts are multiplied with the log probabilities, language by language.
    """
    scores, seen = np.tile(model.log_prior, (len(texts), 1)), np.zeros(len(texts), dtype=bool)
    for owners, grams in ngrams(texts):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        if len(starts):
            seen[owners[starts]] = True
            for i, column in enumerate(model.log_probability.T):
                scores[owners[starts], i] += np.add.reduceat(column[grams], starts)
    if not model.languages:
        return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
    best = scores.argmax(axis=1)
    chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"lang": np.where(seen, np.array(model.languages, dtype=object)[best], UNDETERMINED), "score": np.where(seen, chance, 0.0)})


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``; ``und`` and 0 for null or a text without letters.

    Only the text counts. Columns of ``docs`` named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return predict_languages(shared.value, texts)

    found = docs.select(F.struct("*").alias("row"), predicted(F.col(text)).alias("found"))
    return with_results(found, "row", {"lang_pred": F.col("found.lang"), "score": F.col("found.score")})
