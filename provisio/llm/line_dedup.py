"""Removal of passages that already occurred, found by windows of three lines or parts of long lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.line_parts import Parts, cut_lines, without_parts
from provisio.llm.shingles import mixed
from provisio.llm.store import stored, with_results

WINDOW = 3
_TOGETHER = 1_000_000


def line_windows(parts: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes, the text and the first part's place in it for every ``WINDOW`` consecutive parts of a text."""
    count = max(0, len(parts.texts) - WINDOW + 1)
    marks = parts.hashes()
    hashes = marks[:, :count]
    for step in range(1, WINDOW):
        hashes = mixed(hashes + marks[:, step : count + step])
    whole = parts.texts[:count] == parts.texts[len(parts.texts) - count :]
    texts = parts.texts[:count][whole]
    first = np.searchsorted(parts.texts, texts)
    return hashes[:, whole], texts, np.flatnonzero(whole) - first


def without_windows(texts: list[str], windows: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Each text without the parts of its ``windows``, given by the places of their first parts, and how many lines lost any."""
    parts = cut_lines(texts)
    first = np.searchsorted(parts.texts, np.arange(len(texts)))
    places = np.concatenate([np.asarray(own, dtype=np.int64) + at for own, at in zip(windows, first, strict=True)])
    covered = np.zeros(len(parts.texts), dtype=bool)
    for step in range(WINDOW):
        covered[places + step] = True
    return without_parts(parts, covered)


def _together(texts: pd.Series) -> Iterator[slice]:
    """Slices of ``texts`` of about ``_TOGETHER`` characters; a longer text is alone or ends its slice."""
    groups = texts.str.len().to_numpy(np.int64).cumsum() // _TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    return (slice(low, high) for low, high in zip(cuts, cuts[1:], strict=False) if low < high)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without passages that occurred before, and with ``lines_removed``, the lines that lost text.

    Lines of more than 16 words are cut into parts, at ends of sentences where there are any near.
    Every three consecutive parts or shorter lines that aren't blank form a window. Of the windows
    that are equal in all texts the first stays, by key and then by place; what any later one covers
    goes. A repeat of fewer than three stays; null stays null. A line of over 32 words always has
    three parts, so no later copy of it stays whole.

    Rows that repeat both key and text are one document and come out alike. Null keys come first.
    A column of ``docs`` named ``lines_removed`` is replaced.
    """
    names = [F.col(key).alias("key"), F.xxhash64(text).alias("version")]
    rows = docs.select(F.struct("*").alias("row"), *names)

    def windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _together(batch["text"]):
                part = batch.iloc[some]
                (low, high), texts, places = line_windows(cut_lines(part["text"].tolist()))
                yield part[["key", "version"]].iloc[texts].assign(low=low.view(np.int64), high=high.view(np.int64), place=places.astype(np.int32))

    key_type = docs.schema[key].dataType.simpleString()
    narrow = docs.select(*names, F.col(text).alias("text")).where("text is not null")
    windows = stored(narrow.mapInPandas(windows_of, f"key {key_type}, version long, low long, high long, place int"))
    spot = F.struct("key", "version", "place")
    repeated = stored(windows.groupBy("low", "high").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
                      .where(~F.col("first").eqNullSafe(F.col("last"))).select("low", "high", "first"))
    later = (windows.join(repeated, ["low", "high"]).where(~spot.eqNullSafe(F.col("first")))
             .groupBy("key", "version").agg(F.collect_set("place").alias("windows")))

    @F.pandas_udf("text string, removed int")
    def cleaned(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        result = pd.DataFrame({"text": texts, "removed": 0})
        touched = np.flatnonzero(windows.notna())
        for some in _together(texts.iloc[touched]):
            left, removed = without_windows(texts.iloc[touched[some]].tolist(), windows.iloc[touched[some]].tolist())
            result.iloc[touched[some], 0] = left
            result.iloc[touched[some], 1] = removed
        return result

    touched = F.col("windows").isNotNull()
    same = rows["key"].eqNullSafe(later["key"]) & (rows["version"] == later["version"])
    joined = rows.join(later, same, "left").select("row", F.col("row")[text].alias("text"), "windows")
    changed = joined.select("row", "text", touched.alias("touched"), cleaned(F.when(touched, F.col("text")), F.col("windows")).alias("clean"))
    result = {text: F.when(F.col("touched"), F.col("clean.text")).otherwise(F.col("text")), "lines_removed": F.coalesce("clean.removed", F.lit(0))}
    return with_results(changed, "row", result).select(*docs.drop("lines_removed").columns, "lines_removed")
