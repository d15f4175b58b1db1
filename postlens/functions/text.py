"""Column expressions for cleaning post text and pulling out hashtags, mentions and terms.

Every function maps Columns to a Column, so the same expression serves a table and a
stream, stays inside the JVM and needs no shuffle.  Patterns are Java regular
expressions; ``WORD`` spells out Python's Unicode ``\\w`` (letters, digits, underscore)
so that ``#café`` and ``#東京`` are whole tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"

# Cleaning patterns of the batch report, applied in this order.
RETWEET_MARKER = r"RT @" + WORD + r"*:"
MENTION = r"@" + WORD + r"*"
URL = r"https?://[A-Za-z0-9./]*"
# The intended last cleaning step: anything but an ASCII letter or '#'.
NON_LETTER = r"[^a-zA-Z#]"

HASHTAG = r"#(" + WORD + r"+)"
MENTION_HANDLE = r"@(" + WORD + r"+)"
# A mention but for the @ of an e-mail address.
ADDRESSED_HANDLE = r"(?<!" + WORD + r")@(" + WORD + r"+)"
RETWEET_HANDLE = r"RT @(" + WORD + r"+):"
# A word in the keyword sense: a maximal run of word characters.
WORD_RUN = WORD + r"+"
# A link host: scheme (any case) then letters, digits, dots and hyphens.
LINK_HOST = r"(?i)https?://([A-Za-z0-9.\-]+)"
# A term for term clouds: a run of word characters and apostrophes.
TERM_RUN = r"[\p{L}\p{N}_'’]+"
APOSTROPHE_ENDS = r"^['’]+|['’]+$"
POSSESSIVE = r"['’]s$"
ALL_DIGITS = r"^\p{N}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_pattern(text: Column | str, pattern: str) -> Column:
    """Delete every match of ``pattern`` in one left-to-right pass."""
    return F.regexp_replace(_col(text), F.lit(pattern), F.lit(""))


def strip_retweet_markers(text: Column | str) -> Column:
    """Remove ``RT @handle:`` markers anywhere in the text (case-sensitive)."""
    return remove_pattern(text, RETWEET_MARKER)


def strip_mentions(text: Column | str) -> Column:
    """Remove ``@handle`` runs, a bare ``@`` included."""
    return remove_pattern(text, MENTION)


def strip_urls(text: Column | str) -> Column:
    """Remove ``http(s)://`` and the run of ASCII letters, digits, dots and slashes after it."""
    return remove_pattern(text, URL)


def letters_only(text: Column | str) -> Column:
    """Blank every code point that is not an ASCII letter or ``#`` with one space."""
    return F.regexp_replace(_col(text), F.lit(NON_LETTER), F.lit(" "))


def clean_text(text: Column | str, letters_only_step: bool = False) -> Column:
    """The report's cleaning: retweet markers, then mentions, then URLs.

    Nothing is trimmed or lower-cased.  ``letters_only_step`` adds the intended last step
    that blanks non-letters; by default it is off, matching what the report really does.
    """
    out = strip_urls(strip_mentions(strip_retweet_markers(text)))
    return letters_only(out) if letters_only_step else out


def hashtags(text: Column | str) -> Column:
    """All hashtag runs, in order, without ``#``, case and repeats kept; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(HASHTAG), 1),
        F.array().cast("array<string>"),
    )


def tag_set(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text."""
    return F.array_distinct(F.transform(hashtags(text), lambda t: F.lower(t)))


def mentions(text: Column | str) -> Column:
    """All ``@handle`` runs, in order, without ``@``."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(MENTION_HANDLE), 1),
        F.array().cast("array<string>"),
    )


def addressed_handles(text: Column | str) -> Column:
    """Distinct lower-cased handles that a text mentions, e-mail addresses left out; null text gives []."""
    found = F.regexp_extract_all(_col(text), F.lit(ADDRESSED_HANDLE), 1)
    return F.coalesce(F.array_distinct(F.transform(found, lambda h: F.lower(h))), F.array().cast("array<string>"))


def retweet_handles(text: Column | str) -> Column:
    """Handles that sit inside ``RT @handle:`` markers, in order."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(RETWEET_HANDLE), 1),
        F.array().cast("array<string>"),
    )


def is_retweet(text: Column | str) -> Column:
    """True when the text holds a retweet marker; null text is not a retweet."""
    return F.coalesce(_col(text).rlike(RETWEET_HANDLE), F.lit(False))


def words(text: Column | str) -> Column:
    """Maximal runs of word characters, as used by keyword matching."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def mentions_keyword(text: Column | str, keywords: list[str]) -> Column:
    """True when some word of the text equals one of ``keywords`` ignoring case."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.coalesce(
        F.arrays_overlap(F.transform(words(text), lambda w: F.lower(w)), wanted),
        F.lit(False),
    )


def link_hosts(text: Column | str) -> Column:
    """Hosts of ``http(s)://`` links, lower-cased, one leading ``www.`` removed."""
    raw = F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(LINK_HOST), 1),
        F.array().cast("array<string>"),
    )
    return F.transform(raw, lambda h: F.regexp_replace(F.lower(h), r"^www\.", ""))


def terms(clean: Column | str) -> Column:
    """Words counted for term clouds, in order, case kept.

    Runs of word characters and apostrophes, apostrophes trimmed from both ends, a
    trailing ``'s`` dropped; all-digit words and words under two characters are left out.
    """
    runs = F.coalesce(
        F.regexp_extract_all(_col(clean), F.lit(TERM_RUN), 0),
        F.array().cast("array<string>"),
    )
    trimmed = F.transform(runs, lambda t: F.regexp_replace(t, APOSTROPHE_ENDS, ""))
    singular = F.transform(trimmed, lambda t: F.regexp_replace(t, POSSESSIVE, ""))
    return F.filter(singular, lambda t: (F.length(t) >= 2) & ~t.rlike(ALL_DIGITS))


def split_lines(text: Column | str) -> Column:
    """Pieces of a text between ``\\n`` breaks, ``\\r\\n`` counted as one break."""
    return F.split(_col(text), r"\r?\n", -1)
