"""Sampled SentencePiece segmentations: distinct ones for each text, by Gumbel top-k search."""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count, pairwise
from math import exp, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from provisio.llm.shingles import mixed

_SPACE = "▁"
_words = re.compile(rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+").findall
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = 1_000_000


class Lattices(NamedTuple):
    """Segmentation lattices of words. A node is a place in a word, and its edges are the pieces that can follow."""

    starts: np.ndarray  # first node of each word
    first: np.ndarray  # first edge of each node, and the number of edges
    source: np.ndarray  # of each edge: its node,
    following: np.ndarray  # the node after its piece, -1 at the word's end,
    piece: np.ndarray  # its piece id; negative ids stand for the bytes of a character,
    chance: np.ndarray  # and the probability that a random segmentation from its node on takes it


class Pieces:
    """A SentencePiece vocabulary as a prefix tree in which many places are looked up at a time."""

    def __init__(self, model: str):
        self.processor = SentencePieceProcessor(model_file=model)
        size = self.processor.get_piece_size()
        ordinary = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        states, ends = {"": 0}, []
        for piece in map(self.processor.id_to_piece, ordinary):
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
            ends.append(states[piece])
        self._piece, self._weight = np.full(len(states), -1, np.int32), np.zeros(len(states))
        self._piece[ends] = ordinary
        # The model ranks its pieces but has no probabilities; by Zipf's law they fall with the rank.
        self._weight[ends] = [1 / (10 - self.processor.get_score(i)) for i in ordinary]
        steps = sorted((states[prefix[:-1]] << 21 | ord(prefix[-1]), state) for prefix, state in states.items() if prefix)
        self._steps, self._targets = (np.array(column) for column in zip(*steps, strict=True))
        self._bytes = np.array([self.processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32)

    def lattices(self, words: list[str]) -> Lattices:
        """The lattices of ``words``, which aren't empty."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(letters))
        # Nodes are numbered by their distance from the word's end, because a node's weight follows from later ones.
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        node = np.empty(len(order) + 1, np.int64)
        node[order] = np.arange(len(order))

        found, bare = [], np.ones(len(order), bool)
        place, state, length = order, np.zeros(len(order), np.int64), 0
        while len(place):
            step = state << 21 | letters[place + length]
            at = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            hit = self._steps[at] == step
            place, state, length = place[hit], self._targets[at[hit]], length + 1
            whole = self._piece[state] >= 0
            sources = node[place[whole]]
            bare[sources] = False
            found.append((sources, np.full(len(sources), length), self._piece[state[whole]], self._weight[state[whole]]))
            more = left[place] > length
            place, state = place[more], state[more]
        lone = np.flatnonzero(bare)  # no piece: the character's byte, or a negative id that stands for its bytes
        letter = letters[order[lone]]
        found.append((lone, np.ones(len(lone), np.int64), np.where(letter < 128, self._bytes[letter % 128], -letter - 1).astype(np.int32),
                      np.full(len(lone), 1e-5)))

        source, length, piece, weight = (np.concatenate(column) for column in zip(*reversed(found), strict=True))
        by_node = np.argsort(source, kind="stable")  # the longest piece of a node comes first; it's often the likeliest
        source, length, piece, weight = source[by_node], length[by_node], piece[by_node], weight[by_node]
        first = np.append(0, np.cumsum(np.bincount(source, minlength=len(order))))
        place = order[source]
        following = np.where(left[place] > length, node[place + length], -1)
        beside = np.where(left[order] > 1, node[order + 1], -1)
        scale = np.zeros(len(order) + 1)  # logarithm of the weight of all segmentations from a node on; 0 at the end
        for low, high in pairwise(np.append(0, np.cumsum(np.bincount(left)[1:]))):
            a, b, near = first[low], first[high], scale[beside[low:high]]
            counts = np.diff(first[low : high + 1])
            weight[a:b] *= np.exp(scale[following[a:b]] - np.repeat(near, counts))
            total = np.add.reduceat(weight[a:b], first[low:high] - a)
            weight[a:b] /= np.repeat(total, counts)
            scale[low:high] = near + np.log(total)
        return Lattices(node[ends - sizes], first, source, following, piece, weight)

    def ids(self, pieces: np.ndarray) -> np.ndarray | list[int]:
        """Piece ids, with characters that are no piece spelt in bytes."""
        if (pieces >= 0).all():
            return pieces
        return [i for piece in pieces.tolist()
                for i in ((piece,) if piece >= 0 else self._bytes[list(chr(-piece - 1).encode("utf-8", "replace"))].tolist())]


@lru_cache(maxsize=1)
def pieces_of(model: str) -> Pieces:
    """The vocabulary of this process."""
    return Pieces(model)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Random numbers between 0 and 1 that the keys decide."""
    return ((mixed(keys) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _numbered(key: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return key + (numbers.astype(np.uint64) + np.uint64(1)) * _STEP


def random_paths(rows: list[np.ndarray], keys: np.ndarray, table: Lattices) -> list[np.ndarray]:
    """For each row of nodes, the edges of a random path from every node to the end of its word, one after another."""
    sizes = np.array([len(row) for row in rows])
    stops = np.cumsum(sizes)
    current = np.concatenate(rows)
    draws = mixed(_numbered(np.repeat(keys, sizes), np.arange(len(current)) - np.repeat(stops - sizes, sizes)))
    bound = table.chance.copy()
    bound[table.first[1:] - 1] = 2  # a node's last edge takes what is left
    owners, lengths, steps = np.arange(len(current)), np.zeros(len(current), np.int64), []
    while len(current):
        draws = draws + _STEP
        draw, edge = _uniform(draws), table.first[current]
        late = np.flatnonzero(draw >= bound[edge])
        while len(late):
            draw[late] -= bound[edge[late]]
            edge[late] += 1
            late = late[draw[late] >= bound[edge[late]]]
        steps.append((owners, edge))
        lengths[owners] += 1
        current = table.following[edge]
        onward = current >= 0
        current, owners, draws = current[onward], owners[onward], draws[onward]
    begins = np.append(0, np.cumsum(lengths))
    path = np.empty(begins[-1], np.int64)
    for step, (owners, edge) in enumerate(steps):
        path[begins[owners] + step] = edge
    return np.split(path, begins[stops[:-1]])


def sampled_paths(rows: list[np.ndarray], seeds: np.ndarray, table: Lattices, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each row of words' first nodes, up to ``samples`` distinct edge paths with log probability and log inclusion score.

    Every path has its log probability perturbed by Gumbel noise, and the paths with the largest
    values are a sample without replacement (Kool et al., ICML 2019). They are found best first: a
    set of paths with a common beginning draws its own maximum, below that of the set it came
    from, and only the best set is split, along its best path. The inclusion score is the
    probability that a path exceeds the largest value not taken.
    """
    found: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in rows]
    # A set: minus its maximum, a serial, edges of the common beginning, edges barred after it, next word.
    queues = [[(low, 0, np.empty(0, np.int64), (), 0)] for low in np.log(-np.log(_uniform(seeds))).tolist()]
    serial = count(1)
    for turn in range(samples):
        taken = [(i, *heapq.heappop(queue)) for i, queue in enumerate(queues) if queue]
        if not taken:
            break
        keys = mixed(_numbered(seeds[[i for i, *_ in taken]], np.full(len(taken), turn)))
        heads, tails = [], []
        for (i, _, _, begin, barred, word), draw in zip(taken, _uniform(keys).tolist(), strict=True):
            tail = rows[i][word:]
            if barred:  # leave the common beginning by another edge
                node = table.source[barred[0]]
                edges = np.arange(table.first[node], table.first[node + 1])
                reach = np.cumsum(np.where(np.isin(edges, barred), 0, table.chance[edges]))
                edge = edges[np.searchsorted(reach, draw * reach[-1], side="right")]
                begin = np.append(begin, edge)
                if table.following[edge] >= 0:
                    tail = np.append(table.following[edge], tail)
            heads.append(begin)
            tails.append(tail)
        paths = random_paths(tails, keys, table)
        for (i, low, _, begin, barred, _), head, tail, key in zip(taken, heads, paths, keys, strict=True):
            path = np.concatenate([head, tail]) if len(head) else tail
            chance = table.chance[path]
            before = np.append(0, np.cumsum(np.log(chance)))
            found[i].append((path, float(before[-1]), -low))

            # Split off, at each edge after the common beginning, the paths that leave there.
            left = 1 - chance[len(begin) :]
            if barred:
                left[0] -= table.chance[list(barred)].sum()
            at = np.flatnonzero(left > 1e-12)
            noise = np.log(-np.log(_uniform(_numbered(~key, at))))
            lows = np.logaddexp(low, noise - before[at + len(begin)] - np.log(left[at]))
            wanted = samples - turn  # what is still to be taken, and the first that isn't
            for best in np.argpartition(lows, wanted - 1)[:wanted] if len(lows) > wanted else range(len(lows)):
                place = at[best] + len(begin)
                bars = (*(barred if at[best] == 0 else ()), int(path[place]))
                word = int((table.following[path[:place]] < 0).sum()) + 1
                heapq.heappush(queues[i], (float(lows[best]), next(serial), path[:place], bars, word))
    limits = [-queue[0][0] if queue else -np.inf for queue in queues]
    return [[(path, likely, _log_exceeds(likely - limit)) for path, likely, _ in paths] for paths, limit in zip(found, limits, strict=True)]


def _log_exceeds(x: float) -> float:
    """Logarithm of the probability that Gumbel noise around ``x`` exceeds 0; near ``x`` itself where that is tiny."""
    return x if x < -30 else log(-np.expm1(-exp(min(x, 700.0))))


def _portions(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with about a million letters; a longer text is a run of its own."""
    start = letters = 0
    for i, text in enumerate(texts):
        if letters and letters + len(text) > _LETTERS:
            yield slice(start, i)
            start, letters = i, 0
        letters += len(text)
    yield slice(start, len(texts))


def _model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def decode_ids(rows: DataFrame, ids: str = "ids", model: str | None = None) -> DataFrame:
    """``rows`` with ``text``, the text that the piece ids in ``ids`` stand for, whatever its segmentation.

    Null ids give null, and no ids the empty text. Ids outside the vocabulary, or null among others, are an error.
    A column of ``rows`` named ``text`` is replaced. ``model`` is as in ``sample_segmentations``.
    """
    path = _model_file(model)

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        known = values.notna()
        texts = pieces_of(path).processor.decode([value.tolist() for value in values[known]])
        return pd.Series(texts, index=values.index[known], dtype=object).reindex(values.index)

    return rows.withColumn("text", decoded(ids))


def sample_segmentations(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = 2, seed: int = 0,
                         model: str | None = None) -> DataFrame:
    """Up to ``samples`` distinct random segmentations of every whole text, drawn without replacement.

    Returns a row for each: the key, ``sample`` (from 1, largest perturbed probability first),
    ``ids`` (piece ids, which decode to the text), ``log_probability`` and ``log_inclusion``,
    the logarithm of the probability with which the search takes this segmentation. The key and ``seed`` decide the
    draw, so a row comes out alike wherever it is computed. A text with fewer segmentations gives
    fewer rows; null and empty texts give one without ids. ``model`` is a SentencePiece file, by
    default the BPE model with byte fallback in the folder that TOKENIZER_DIR names.
    """
    path = _model_file(model)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = pieces_of(path)
        for batch in batches:
            texts = [vocabulary.processor.normalize(value or "") for value in batch["text"]]
            for portion in _portions(texts):
                # No piece joins a letter to a following space, so the lattice of a text is that of its words in a row.
                numbers: defaultdict[str, int] = defaultdict(count().__next__)
                rows = [np.fromiter(map(numbers.__getitem__, _words(value)), np.int64) for value in texts[portion]]
                table = vocabulary.lattices(list(numbers))
                names = batch["key"].iloc[portion].tolist()
                seeds = np.frombuffer(b"".join(blake2b(f"{seed} {name}".encode(), digest_size=8).digest() for name in names), "<u8")
                found = sampled_paths([table.starts[row] for row in rows], seeds, table, samples)
                yield pd.DataFrame(
                    [(name, i + 1, vocabulary.ids(table.piece[edges]), likely, inclusion)
                     for name, paths in zip(names, found, strict=True) for i, (edges, likely, inclusion) in enumerate(paths)],
                    columns=["key", "sample", "ids", "log_probability", "log_inclusion"])

    key_type = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
            .mapInPandas(sampled, "key string, sample int, ids array<int>, log_probability double, log_inclusion double")
            .select(F.col("key").cast(key_type).alias(key), "sample", "ids", "log_probability", "log_inclusion"))
