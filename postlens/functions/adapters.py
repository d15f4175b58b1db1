"""A typed adapter that runs a user-supplied scorer as an Arrow-batched pandas UDF.

The engine's own lexicon scorer is a native expression; this adapter is the extension
point for scorers that cannot be expressed in Spark SQL.  The user writes a plain Python
function from text to four floats ``(neg, neu, pos, compound)``; the adapter applies it to
each text of an Arrow batch inside the executor, so rows never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SCORE_TYPE = "neg double, neu double, pos double, compound double"

Scorer = Callable[[str], tuple[float, float, float, float]]


def scorer_udf(fn: Scorer) -> Callable[[Column], Column]:
    """Wrap ``fn`` as a column function returning a struct of neg, neu, pos and compound.

    Null text gives a null struct without calling ``fn``.
    """

    @pandas_udf(SCORE_TYPE)
    def apply(texts: pd.Series) -> pd.DataFrame:
        rows = [fn(t) if t is not None else (None, None, None, None) for t in texts]
        return pd.DataFrame(rows, columns=["neg", "neu", "pos", "compound"], dtype="float64")

    def column(text: Column | str) -> Column:
        c = F.col(text) if isinstance(text, str) else text
        return F.when(c.isNotNull(), apply(c))

    return column


def punctuation_scorer(text: str) -> tuple[float, float, float, float]:
    """An example scorer: exclamation marks push positive, question marks negative."""
    e, q = text.count("!"), text.count("?")
    d = e + q + 1
    return round(q / d, 3), round(1 / d, 3), round(e / d, 3), round((e - q) / d, 4)
