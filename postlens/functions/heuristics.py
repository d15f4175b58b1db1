"""The full valence-lexicon scorer: the core lexicon sum plus the method's five heuristics.

Following Hutto and Gilbert (ICWSM 2014), on top of the core scorer in
:mod:`postlens.functions.scoring` (same tokens, same lexicon lookup):

1. Degree modifiers (boosters and dampeners) score 0 themselves.
2. Capitals: an all-capitals token, in a text where some other token is not, gains
   ``CAPS`` in magnitude.
3. Degree: each booster (dampener) among the three previous tokens adds (subtracts)
   ``DEGREE`` in magnitude, scaled by 1, 0.95 and 0.9 with distance.
4. Negation: each negator among the three previous tokens multiplies the valence by
   ``NEGATION``.
5. Contrast: valences before the first contrast word are multiplied by 0.5, after it by 1.5.
6. Punctuation: emphasis is ``EXCLAMATION`` per ``!`` (at most four), plus ``QUESTION`` per
   ``?`` when there are two or three, or ``MANY_QUESTIONS`` when there are more; it is
   added to the magnitude of a non-zero sum, and to the larger of the positive and negative
   masses (neither on a tie).

Zero-valence tokens stay 0 through steps 2-5.  The modifier words come from a
``(term, kind)`` table with kinds ``booster``, ``dampener``, ``negator`` and ``contrast``.
Everything is one row-local expression over the token array, so it runs wherever the core
scorer runs, batch or stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.scoring import ALPHA, Lexicon, _computed_once, score_tokens

# The method's published constants.
CAPS = 0.733
DEGREE = 0.293
DEGREE_SCALES = (1.0, 0.95, 0.9)
NEGATION = -0.74
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION = 0.292
MAX_EXCLAMATIONS = 4
QUESTION = 0.18
MANY_QUESTIONS = 0.96

KINDS = ("booster", "dampener", "negator", "contrast")
MAX_MODIFIERS = 10_000


@dataclass(frozen=True)
class Modifiers:
    """Lower-cased modifier words by kind."""

    kinds: dict[str, str]

    @classmethod
    def from_table(cls, table: DataFrame, term: str = "term", kind: str = "kind") -> "Modifiers":
        """Collect a ``(term, kind)`` word list after checking that it is small."""
        rows = (table.where(F.col(kind).isin(*KINDS))
                .select(F.lower(term).alias("t"), F.col(kind).alias("k")).distinct()
                .limit(MAX_MODIFIERS + 1).collect())
        if len(rows) > MAX_MODIFIERS:
            raise ValueError(f"more than {MAX_MODIFIERS} modifier words")
        return cls({r["t"]: r["k"] for r in rows})

    def kind_of(self, token: Column) -> Column:
        """The kind of a lower-cased token, or null."""
        if not self.kinds:
            return F.lit(None).cast("string")
        table = F.create_map(*[x for t, k in sorted(self.kinds.items()) for x in (F.lit(t), F.lit(k))])
        return F.element_at(table, token)


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def full_score(df: DataFrame, lexicon: Lexicon, modifiers: Modifiers, text: str = "text"
               ) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` with all heuristics applied."""
    staged = _computed_once(df, _toks=score_tokens(text))
    staged = _computed_once(staged, _kinds=F.transform("_toks", lambda t: modifiers.kind_of(F.lower(t))))
    toks, kinds = F.col("_toks"), F.col("_kinds")
    caps_differ = F.exists(toks, lambda t: ~_is_caps(t))
    first_contrast = F.array_position(kinds, "contrast")

    def valence(t: Column, i: Column) -> Column:
        kind = F.get(kinds, i)
        base = F.when(kind.isin("booster", "dampener"), F.lit(0.0)).otherwise(lexicon.lookup(t))
        cap = F.when(_is_caps(t) & caps_differ, F.lit(CAPS)).otherwise(F.lit(0.0))
        degree, negation = F.lit(0.0), F.lit(1.0)
        for j, scale in enumerate(DEGREE_SCALES, start=1):
            before = F.coalesce(F.get(kinds, i - j), F.lit(""))
            degree = degree + F.when(before == "booster", DEGREE * scale) \
                .when(before == "dampener", -DEGREE * scale).otherwise(0.0)
            negation = negation * F.when(before == "negator", F.lit(NEGATION)).otherwise(F.lit(1.0))
        contrast = F.when(first_contrast == 0, F.lit(1.0)) \
            .when(i + 1 < first_contrast, F.lit(BEFORE_CONTRAST)) \
            .when(i + 1 > first_contrast, F.lit(AFTER_CONTRAST)).otherwise(F.lit(1.0))
        shaped = F.signum(base) * (F.abs(base) + cap + degree) * negation * contrast
        return F.when(base == 0, F.lit(0.0)).otherwise(shaped)

    staged = _computed_once(staged, _vals=F.transform(toks, valence))
    bangs = F.least(_count(F.col(text), "!"), F.lit(MAX_EXCLAMATIONS))
    questions = _count(F.col(text), "?")
    emphasis = bangs * EXCLAMATION + F.when(questions > 3, F.lit(MANY_QUESTIONS)) \
        .when(questions > 1, questions * QUESTION).otherwise(F.lit(0.0))
    vals = F.col("_vals")
    sums = F.struct(
        F.aggregate(vals, F.lit(0.0), lambda a, v: a + v).alias("s"),
        F.aggregate(vals, F.lit(0.0), lambda a, v: a + F.when(v > 0, v + 1).otherwise(0.0)).alias("p"),
        F.aggregate(vals, F.lit(0.0), lambda a, v: a + F.when(v < 0, F.abs(v) + 1).otherwise(0.0)).alias("n"),
        F.size(F.filter(vals, lambda v: v == 0)).cast("double").alias("z"),
        emphasis.cast("double").alias("e"))
    staged = _computed_once(staged, _sum=sums)
    s, p, n, z, e = (F.col("_sum")[k] for k in ("s", "p", "n", "z", "e"))
    s2 = F.when(s > 0, s + e).when(s < 0, s - e).otherwise(s)
    p2 = F.when(p > n, p + e).otherwise(p)
    n2 = F.when(n > p, n + e).otherwise(n)
    total = p2 + n2 + z
    has_text = F.col(text).isNotNull()

    def share(x: Column) -> Column:
        return F.when(~has_text, F.lit(None).cast("double")).when(total == 0, F.lit(0.0)) \
            .otherwise(F.round(x / total, 3))

    return (staged.withColumn("neg", share(n2)).withColumn("neu", share(z))
            .withColumn("pos", share(p2))
            .withColumn("compound", F.when(has_text, F.round(s2 / F.sqrt(s2 * s2 + F.lit(ALPHA)), 4)))
            .drop("_toks", "_kinds", "_vals", "_sum"))
