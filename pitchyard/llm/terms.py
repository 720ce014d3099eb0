"""Matches of a character class in texts of any length."""

from __future__ import annotations

from collections.abc import Iterator
from re import Pattern
from typing import AnyStr


def matched_runs(inside: Pattern[AnyStr], outside: Pattern[AnyStr], text: AnyStr, size: int = 1 << 20) -> Iterator[list[AnyStr]]:
    """All matches of ``inside``, a list for about every ``size`` characters.

    ``inside`` must match maximal runs of the characters that ``outside`` does
    not match; no run is cut.
    """
    start = 0
    while start < len(text):
        gap = outside.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield inside.findall(text, start, end)
        start = end
