"""Where the fields of fixed-width lines begin, from what stands in each column of many lines."""

from __future__ import annotations

import numpy as np

SIGNS = 129  # ASCII, and one for all other characters
SPACE, DASH, OTHER = 32, 45, 128
DATE = "dddd-dd-dd"

# What a field costs, and what in a field speaks against it.
FIELD = 1.0
WORD_STARTS = 20.0  # lines in which a word starts after padding, or in a code after any space
MIXED = 8.0  # of a code: letters beside digits, where neither is the same in all lines
WORDS_IN_TEXT = 0.3  # of a text: lines in which a word starts after a single space
SOLID_IN_TEXT = 0.15  # of a text: columns that are filled with digits, or with letters, in all lines
TEXT = 0.5
SEVERAL_WORDS = 0.05  # share of lines with a second word that makes a text
DATE_CUT = 3.0  # of any other field that shares columns with a date


def count_signs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each sign stands in each column, and in how many lines a word starts there after one space, and after more."""
    width = max(map(len, lines), default=0)
    text = np.array([line.ljust(width) for line in lines], f"U{max(width, 1)}").view(np.uint32).reshape(len(lines), max(width, 1))[:, :width]
    codes = np.minimum(text, OTHER).astype(np.int64)
    counts = np.bincount((np.arange(width) * SIGNS + codes).ravel(), minlength=width * SIGNS).reshape(width, SIGNS)
    word = text != SPACE
    starts = np.zeros((2, width), np.int64)
    starts[0, 1:] = (word[:, 1:] & ~word[:, :-1]).sum(axis=0)
    starts[1, 2:] = (word[:, 2:] & ~word[:, 1:-1] & ~word[:, :-2]).sum(axis=0)
    starts[0] -= starts[1]
    return counts, starts


def _within(values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over all columns after ``a`` up to ``b``, for every ``a`` and ``b``."""
    sums = np.cumsum(values)
    return sums[None, :] - sums[:, None]


def split_columns(counts: np.ndarray, starts: np.ndarray, lines: int) -> list[tuple[int, int]]:
    """The fields, as first column and number of columns from 0 on, that explain all columns at the least cost.

    A field is a date, a code or a text.  A code is a single word at the left, of
    one class of signs but for signs that all lines share; a text may have several
    words.  The best split of the first columns is extended field by field.  Columns
    that hardly any line fills belong to the field before them.
    """
    digits, letters = counts[:, 48:58].sum(axis=1), counts[:, 65:91].sum(axis=1) + counts[:, 97:123].sum(axis=1) + counts[:, OTHER]
    filled = counts.sum(axis=1) - counts[:, SPACE]
    width = int(np.flatnonzero(filled >= 0.02 * lines).max(initial=-1)) + 1
    if not width:
        return []
    filled, digits, letters, signs = (x[:width].astype(float) for x in (filled, digits, letters, counts))
    held = np.maximum(filled, 1)
    signs[:, SPACE] = 0
    varied = 1 - signs.max(axis=1) / held
    kinds = np.stack([digits, letters, filled - digits - letters]) / held
    change = np.abs(np.diff(kinds, axis=1, prepend=kinds[:, :1])).sum(axis=0) / 2 * np.minimum(filled, np.roll(filled, 1)) / lines
    mixed = change * varied * np.roll(varied, 1)
    near, far = _within(starts[0, :width] / lines), _within(starts[1, :width] / lines)
    solid = np.maximum(digits, letters) / lines

    length = np.arange(width)[None, :] - np.arange(width)[:, None] + 1
    code = WORD_STARTS * (near + far) + MIXED * _within(mixed)
    text = TEXT + WORDS_IN_TEXT * near + WORD_STARTS * far + SOLID_IN_TEXT * _within(np.where(solid > 0.9, solid, 0))
    cost = np.where(near > SEVERAL_WORDS, np.minimum(code, text), code)
    for a in range(width - len(DATE) + 1):
        share = np.array([digits[a + i] if sign == "d" else counts[a + i, DASH] for i, sign in enumerate(DATE)]) / held[a : a + len(DATE)]
        if share.min() > 0.7:
            b = a + len(DATE) - 1
            cost[:b + 1, a:] += DATE_CUT
            cost[a, b] = 0
    cost = np.where(length > 0, cost + FIELD, np.inf)

    best, first = np.full(width + 1, np.inf), np.zeros(width + 1, int)
    best[0] = 0
    for end in range(1, width + 1):
        through = best[:end] + cost[:end, end - 1]
        first[end] = int(through.argmin())
        best[end] = through[first[end]]
    fields, end = [], width
    while end:
        fields.append((int(first[end]), end - int(first[end])))
        end = int(first[end])
    return fields[::-1]
