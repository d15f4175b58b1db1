"""Lexicon sentiment scoring as native Spark expressions.

The scorer follows the published valence-lexicon method (Hutto and Gilbert, ICWSM 2014) in
its core form:

1. Split the text on white space.  Strip ASCII punctuation from both ends of a token,
   unless two or fewer characters would remain (so ``:)`` and ``:D`` survive).
2. A token's valence ``v`` is that of the single-word lexicon term equal to it ignoring
   case (the mean when several terms fold to the same lower-case form); otherwise 0.
3. ``s = sum(v)`` and ``compound = s / sqrt(s*s + 15)``, rounded to four decimals.
4. ``P = sum(v + 1 | v > 0)``, ``N = sum(1 - v | v < 0)``, ``Z = count(v = 0)``; ``pos``,
   ``neg`` and ``neu`` are their shares of ``P + N + Z``, rounded to three decimals.
   A text without tokens scores four zeros; a null text scores nulls.

The lexicon lookup is the one physical choice Catalyst cannot make for us.  A single map
literal is searched linearly by Spark, so the lexicon is spread over hash buckets of small
map literals, indexed by ``crc32(token)``: one stateless expression that needs no shuffle and
serves batch and streaming alike.  Lexicons too large for a literal are scored with a join
instead (:func:`score_by_join`).
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.split() sees it.
WHITESPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"
# ASCII punctuation at either end of a token.
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"
# compound = s / sqrt(s^2 + ALPHA), the normalisation constant of the method.
ALPHA = 15.0
# Threshold for the report's three-way label.
THRESHOLD = 0.05
# Largest lexicon compiled into a literal expression; beyond it, score with a join.
MAX_LITERAL_TERMS = 200_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_tokens(text: Column | str) -> Column:
    """White-space tokens with edge punctuation stripped unless <= 2 characters remain."""
    pieces = F.filter(F.split(_col(text), WHITESPACE), lambda t: t != "")

    # Both forms first, so that the regular expression runs once per token.
    both = F.transform(pieces, lambda t: F.struct(t.alias("whole"), F.regexp_replace(t, EDGE_PUNCTUATION, "").alias("word")))
    return F.transform(both, lambda t: F.when(F.length(t["word"]) <= 2, t["whole"]).otherwise(t["word"]))


@dataclass(frozen=True)
class Lexicon:
    """A valence lexicon folded to lower case, ready to compile into a lookup expression."""

    valences: dict[str, float]

    @classmethod
    def from_table(cls, table: DataFrame, term: str = "term", valence: str = "valence",
                   max_terms: int = MAX_LITERAL_TERMS) -> "Lexicon":
        """Fold a ``(term, valence)`` table: multi-word terms dropped, case folded by mean.

        The table is a fixed word list; its size is checked before it leaves the cluster,
        and a lexicon larger than ``max_terms`` raises so that callers use the join path.
        """
        rows = folded_terms(table, term, valence).limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise ValueError(
                f"lexicon has more than {max_terms} terms; score it with score_by_join")
        return cls({r["term"]: float(r["valence"]) for r in rows})

    def _bucket_count(self) -> int:
        n = 1
        while n < 2 * max(len(self.valences), 1):
            n *= 2
        return n

    def valences_of(self, tokens: Column) -> Column:
        """Valence of each token of an array, matched ignoring case; each is lower-cased once."""
        return F.transform(F.transform(tokens, lambda t: F.lower(t)), self.lookup_lower)

    def lookup(self, token: Column) -> Column:
        """Valence of a token matched ignoring case; 0.0 when the token is unknown."""
        return self.lookup_lower(F.lower(token))

    def lookup_lower(self, key: Column) -> Column:
        """Valence of a lower-case token; 0.0 when it is unknown."""
        n = self._bucket_count()
        buckets: list[dict[str, float]] = [{} for _ in range(n)]
        for term, v in self.valences.items():
            buckets[zlib.crc32(term.encode("utf-8")) % n][term] = v
        table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")
        slot = (F.crc32(key) % F.lit(n) + F.lit(1)).cast("int")
        return F.coalesce(F.element_at(F.element_at(table, slot), key), F.lit(0.0))

    def to_frame(self, spark) -> DataFrame:
        """The folded lexicon as a small ``(term, valence)`` DataFrame."""
        return spark.createDataFrame(sorted(self.valences.items()), "term string, valence double")



# AFINN-111 (Nielsen 2011) ships with PySpark; its -5..5 valences are scaled by 0.8 onto -4..4.
AFINN_FILE = ("data", "streaming", "AFINN-111.txt")
AFINN_SCALE = 0.8


def bundled_lexicon(scale: float = AFINN_SCALE) -> Lexicon:
    """The AFINN-111 word list of the installed PySpark, for when no lexicon table is given.

    The file is read on the driver (about 2,500 lines); multi-word entries are dropped and
    case variants folded by their mean, as for a lexicon table.
    """
    import os

    import pyspark

    path = os.path.join(os.path.dirname(pyspark.__file__), *AFINN_FILE)
    sums: dict[str, list[float]] = {}
    with open(path, encoding="utf-8") as f:
        for line in f:
            term, _, value = line.rstrip("\n").rpartition("\t")
            if term and not any(ch.isspace() for ch in term):
                sums.setdefault(term.lower(), []).append(float(value) * scale)
    return Lexicon({t: sum(v) / len(v) for t, v in sums.items()})

def _sums(valences: Column) -> Column:
    """One pass over the valences: struct of s, P, N and Z."""
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("p"),
                    F.lit(0.0).alias("n"), F.lit(0).alias("z"))

    def step(acc: Column, v: Column) -> Column:
        return F.struct(
            (acc["s"] + v).alias("s"),
            (acc["p"] + F.when(v > 0, v + 1).otherwise(0.0)).alias("p"),
            (acc["n"] + F.when(v < 0, F.lit(1.0) - v).otherwise(0.0)).alias("n"),
            (acc["z"] + F.when(v == 0, 1).otherwise(0)).alias("z"),
        )

    return F.aggregate(valences, zero, step)


def compound_of(s: Column, digits: int = 4) -> Column:
    """Normalise a valence sum into [-1, 1], rounded to ``digits`` decimals."""
    return F.round(s / F.sqrt(s * s + F.lit(ALPHA)), digits)


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a one-element ``inline``, a generator.

    Filters on anything derived from these columns (a label, say) cannot be pushed below a
    generator, so the optimizer never copies the scoring into a pushed-down filter and
    each row is scored once.
    """
    once = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(once)))


def score(df: DataFrame, lexicon: Lexicon, text: str = "text", prefix: str = "",
          with_tokens: bool = False) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` (and optionally ``tokens``) to ``df``.

    Valences are looked up and summed in one pass per row; every step is a narrow,
    row-local expression.
    """
    vals = f"{prefix}_valences"
    sums = f"{prefix}_sums"
    valences = lexicon.valences_of(score_tokens(text))
    staged = _computed_once(_computed_once(df, **{vals: valences}), **{sums: _sums(F.col(vals))})
    s, p, n, z = (F.col(sums)[k] for k in ("s", "p", "n", "z"))
    total = p + n + z
    has_text = F.col(text).isNotNull()

    def share(x: Column) -> Column:
        return F.when(~has_text, F.lit(None).cast("double")).when(
            total == 0, F.lit(0.0)).otherwise(F.round(x / total, 3))

    out = staged.withColumn(f"{prefix}neg", share(n)) \
        .withColumn(f"{prefix}neu", share(z)) \
        .withColumn(f"{prefix}pos", share(p)) \
        .withColumn(f"{prefix}compound",
                    F.when(has_text, compound_of(s)).otherwise(F.lit(None).cast("double")))
    if with_tokens:
        out = out.withColumn(f"{prefix}tokens", F.coalesce(F.size(F.col(vals)), F.lit(0))
                             .cast("long"))
    return out.drop(vals, sums)


def compound_only(df: DataFrame, lexicon: Lexicon, text: str = "text",
                  out: str = "compound") -> DataFrame:
    """Add just the compound score of ``text``; null text gives null."""
    s_col = f"_{out}_sum"
    s = F.aggregate(lexicon.valences_of(score_tokens(text)), F.lit(0.0), lambda a, v: a + v)
    staged = _computed_once(df, **{s_col: s})
    return staged.withColumn(
        out, F.when(F.col(text).isNotNull(), compound_of(F.col(s_col)))
        .otherwise(F.lit(None).cast("double"))
    ).drop(s_col)


def folded_terms(table: DataFrame, term: str = "term", valence: str = "valence") -> DataFrame:
    """A lexicon table as (term, valence): single words in lower case, the mean where several fold together."""
    usable = F.col(term).isNotNull() & F.col(valence).isNotNull() & ~F.col(term).rlike(r"\s")
    return table.where(usable).groupBy(F.lower(term).alias("term")).agg(F.avg(valence).alias("valence"))


def term_rows(df: DataFrame, key: str, text: str = "text", once: bool = False) -> DataFrame:
    """(key, term): the lower-cased scoring tokens of each row, repeats too unless ``once``; no task holds more than a row's."""
    terms = F.transform(score_tokens(text), lambda t: F.lower(t))
    return df.select(key, F.explode(F.array_distinct(terms) if once else terms).alias("term"))


def score_by_join(df: DataFrame, lexicon_table: DataFrame, key: str, text: str = "text",
                  share_digits: int = 3, compound_digits: int = 4) -> DataFrame:
    """The scores of :func:`score` for a lexicon of any size, which stays a distributed table.

    ``key`` must identify rows of ``df``. Terms are joined to the folded lexicon (Spark chooses
    broadcast or shuffle by size), summed per key, and joined back.
    """
    v = F.coalesce("valence", F.lit(0.0))
    part = lambda where, value: F.sum(F.when(where, value).otherwise(0.0))
    sums = term_rows(df, key, text).join(folded_terms(lexicon_table), "term", "left").groupBy(key).agg(
        F.sum(v).alias("_s"), part(v > 0, v + 1).alias("_p"), part(v < 0, 1 - v).alias("_n"), part(v == 0, F.lit(1.0)).alias("_z"))
    total = F.col("_p") + F.col("_n") + F.col("_z")
    known = lambda c: F.when(F.col(text).isNotNull(), F.coalesce(c, F.lit(0.0)))
    return df.join(sums, key, "left").withColumns({
        "neg": known(F.round(F.col("_n") / total, share_digits)), "neu": known(F.round(F.col("_z") / total, share_digits)),
        "pos": known(F.round(F.col("_p") / total, share_digits)),
        "compound": known(compound_of(F.col("_s"), compound_digits))}).drop("_s", "_p", "_n", "_z")


def threshold_label(compound: Column | str, t: float = THRESHOLD) -> Column:
    """The report's label: 1 at or above ``t``, -1 at or below ``-t``, else 0 (null: 0)."""
    c = _col(compound)
    return F.when(c >= t, 1).when(c <= -t, -1).otherwise(0).cast("int")


def rounded_label(compound: Column | str) -> Column:
    """The live job's label: compound rounded half to even (0.5 gives 0; null gives 0)."""
    return F.coalesce(F.bround(_col(compound), 0).cast("int"), F.lit(0))


def sign_label(compound: Column | str) -> Column:
    """``positive``, ``negative`` or ``neutral`` by the sign of compound (null: neutral)."""
    c = _col(compound)
    return F.when(c > 0, "positive").when(c < 0, "negative").otherwise("neutral")
