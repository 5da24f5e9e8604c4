"""Report periods: closed date ranges given as ``yyyy-MM-dd`` text."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_day(text: str | dt.date) -> dt.date:
    """Parse a ``yyyy-MM-dd`` day, rejecting anything else (including real timestamps)."""
    if isinstance(text, dt.datetime):
        raise ValueError(f"expected a day, got a timestamp: {text!r}")
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _DAY.fullmatch(text):
        raise ValueError(f"malformed day {text!r}: expected yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"malformed day {text!r}: {exc}") from None


@dataclass(frozen=True)
class Period:
    """A closed range of sale days; a first day after the last day is an empty period."""

    first: dt.date
    last: dt.date

    @classmethod
    def of(cls, first: str | dt.date, last: str | dt.date) -> "Period":
        return cls(parse_day(first), parse_day(last))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = dt.date(year, month, 1)
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        return cls(start, nxt - dt.timedelta(days=1))

    @property
    def empty(self) -> bool:
        return self.first > self.last

    def days(self) -> int:
        return max(0, (self.last - self.first).days + 1)


AUGUST_2019 = Period.month(2019, 8)
JULY_2019 = Period.month(2019, 7)
