"""The feed's filters, evaluated in Spark instead of by the remote feed.

Each returns a boolean Column for ``where``; a null result drops the row, so null inputs
never match.  The predicates are left unwrapped (no ``coalesce``), so Catalyst can push the
comparisons on ``lang``, ``lon`` and ``lat`` into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import mentions_keyword


@dataclass(frozen=True)
class Box:
    """A west, south, east, north box; edges count as inside."""
    west: float = -74.0
    south: float = 40.0
    east: float = -73.0
    north: float = 41.0


@dataclass(frozen=True)
class FeedFilter:
    """Requested languages, a box and tracked keywords, combined with ``any`` or ``all``."""
    langs: tuple[str, ...] = ("en",)
    box: Box = field(default_factory=Box)
    keywords: tuple[str, ...] = ("Kelsar",)
    match: str = "any"

    def condition(self, lang: str = "lang", lon: str = "lon", lat: str = "lat",
                  text: str = "text") -> Column:
        in_lang = language_in(list(self.langs), lang)
        in_box = inside_box(self.box, lon, lat)
        has_kw = mentions_keyword(F.col(text), list(self.keywords))
        if self.match == "all":
            place = in_box & has_kw
        elif self.match == "any":
            place = in_box | has_kw
        else:
            raise ValueError("match must be 'any' or 'all'")
        return in_lang & place


def language_in(langs: list[str], lang: str = "lang") -> Column:
    """``lang`` equals one of ``langs`` exactly; null never matches."""
    return F.col(lang).isin(langs)


def inside_box(box: Box, lon: str = "lon", lat: str = "lat") -> Column:
    """The point lies in the box, edges included; null coordinates never match."""
    return F.col(lon).between(box.west, box.east) & F.col(lat).between(box.south, box.north)


def keyword_match(keywords: list[str], text: str = "text") -> Column:
    """Some word of ``text`` equals a keyword ignoring case; null text never matches."""
    return mentions_keyword(F.col(text), keywords)
