"""Lines of many texts cut into parts, hashed and put together again with NumPy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from provisio.llm.shingles import mixed, power_tables

LONGEST = 16
_REACH = 5
_CHARACTERS = 0x110000
_SPACE, _UNSPACED, _END, _QUOTE = 1, 2, 4, 8
# Thai to Tibetan, Burmese, Khmer, kana, Chinese: written without spaces, so each character counts as a word.
_UNSPACED_RANGES = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x4DBF),
                    (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_SENTENCE_ENDS = ".!?。！？"
_CLOSING_QUOTES = "\"')”»」"


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each character its kinds, and two random numbers."""
    kinds = np.zeros(_CHARACTERS, dtype=np.uint8)
    kinds[[c for c in range(0x3001) if chr(c).isspace()]] = _SPACE
    for low, high in _UNSPACED_RANGES:
        kinds[low : high + 1] = _UNSPACED
    kinds[list(map(ord, _SENTENCE_ENDS))] |= _END
    kinds[list(map(ord, _CLOSING_QUOTES))] |= _QUOTE
    return kinds, mixed(np.arange(1, 2 * _CHARACTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1)


@dataclass(frozen=True)
class Parts:
    """``characters`` of all texts, each ended by a line feed; ``text_ends`` and ``line_ends`` are places of
    line feeds. A part reaches from the first character of its first word to behind its last word."""

    characters: np.ndarray
    text_ends: np.ndarray
    line_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    texts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes of each part."""
        powers, inverses = power_tables(len(self.characters) + 1)
        result = []
        for numbers in _character_tables()[1]:
            sums = np.zeros(len(self.characters) + 1, dtype=np.uint64)
            np.cumsum(numbers[self.characters] * powers[: len(self.characters)], out=sums[1:])
            result.append(mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts]))
        return np.stack(result)


def cut_lines(texts: list[str]) -> Parts:
    """The parts of all lines that aren't blank: lines whole, or parts of at most ``LONGEST`` words if they have more.

    A cut depends only on the words near it, so a passage is cut alike in any line. It comes after
    the word that ranks first among its neighbours: ends of sentences first, then by hash.
    """
    characters = np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds, numbers = _character_tables()
    kind = kinds[characters]
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1
    line_ends = np.flatnonzero(characters == 10)
    space, alone = (kind & _SPACE) > 0, (kind & _UNSPACED) > 0
    begins = ~space
    begins[1:] &= space[:-1] | alone[1:] | alone[:-1]
    stops = ~space[:-1] & (space[1:] | begins[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    line = np.searchsorted(line_ends, starts)
    count = len(starts)
    place = np.arange(count)
    new_line = np.ones(count, dtype=bool)
    new_line[1:] = line[1:] != line[:-1]
    first, size = _stretches(new_line)

    last = kind[ends - 1]
    closes = (last & _END) > 0
    closes |= ((last & _QUOTE) > 0) & (ends - starts > 1) & ((kind[ends - 2] & _END) > 0)
    # Words are told apart well enough by length and by their first, middle and last characters.
    mark = mixed(numbers[0][characters[starts]] + numbers[1][characters[ends - 1]] * np.uint64(3)
                 + numbers[1][characters[(starts + ends) // 2]] * np.uint64(5) + (ends - starts).astype(np.uint64))
    rank = (mark >> np.uint64(2)).astype(np.int64) + np.where(closes, 0, 1 << 62)
    cut = (size > LONGEST) & (place - first >= _REACH) & (place - first < size - _REACH)
    for step in range(1, _REACH + 1):
        cut[step:] &= rank[step:] < rank[:-step]
        cut[:-step] &= rank[:-step] <= rank[step:]
    segment = new_line.copy()
    segment[1:] |= cut[:-1]
    first, size = _stretches(segment)
    # Even pieces of at most LONGEST words.
    piece = ((place - first + 1) * -(-size // LONGEST) - 1) // size
    opens = segment.copy()
    opens[1:] |= piece[1:] != piece[:-1]
    at = np.flatnonzero(opens)
    lines = line[at]
    return Parts(characters, text_ends, line_ends, starts[at], ends[np.append(at[1:], count) - 1] if count else ends, lines,
                 np.searchsorted(text_ends, starts[at]))


def _stretches(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, where its stretch begins and how long it is; a stretch begins where ``opens`` is true."""
    at = np.flatnonzero(opens)
    sizes = np.diff(np.append(at, len(opens)))
    return np.repeat(at, sizes), np.repeat(sizes, sizes)


def without_parts(parts: Parts, covered: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The texts without the ``covered`` parts, and how many lines of each lost any.

    A line that lost all its parts goes with the blank lines after it.
    """
    lines = len(parts.line_ends)
    whole, lost = (np.bincount(parts.lines[chosen], minlength=lines) for chosen in (slice(None), covered))
    text_of = np.searchsorted(parts.text_ends, parts.line_ends)
    # Blank lines follow the last line before them that isn't, within their text.
    leader = np.maximum.accumulate(np.where(whole > 0, np.arange(lines), -1))
    gone = (leader >= 0) & (whole == lost)[leader] & (text_of == text_of[leader])
    line_starts = np.append(0, parts.line_ends[:-1] + 1)

    keep = np.ones(len(parts.characters) + 1, dtype=np.int8)
    change = np.zeros(len(keep), dtype=np.int8)
    opens = np.append(True, parts.lines[1:] != parts.lines[:-1])[: len(parts.lines)]
    starts = np.where(opens, line_starts[parts.lines], parts.starts)
    closes = np.append(opens[1:], True)[: len(opens)]
    ends = np.where(closes, parts.line_ends[parts.lines], np.append(starts[1:], 0)[: len(starts)])
    np.add.at(change, starts[covered], 1)
    np.add.at(change, ends[covered], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    blank = gone & (whole == 0)
    keep &= np.repeat(~blank, parts.line_ends - line_starts + 1)
    keep[parts.line_ends] = ~gone
    before = np.append(0, np.cumsum(keep))
    left = parts.characters[keep].tobytes().decode("utf-32-le", "surrogatepass")
    ends = before[parts.text_ends + 1]
    texts = [left[low:high].removesuffix("\n") for low, high in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)]
    return texts, np.bincount(text_of[lost > 0], minlength=len(parts.text_ends))
