"""A text classifier that learns labels from labelled texts: hashed words and a multinomial logistic regression.

Training runs on Spark over all rows and keeps one weight for each hash bucket and label, however many rows or words
there are. The fitted pipeline takes raw text, so a saved one labels new texts by itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A run of letters, digits and underscores, or one of other signs, so that ":)" is a token and "nice!!!" two.
TOKENS = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
BUCKETS = 1 << 16


def fit_labels(rows: DataFrame, text: str = "text", label: str = "label", buckets: int = BUCKETS, rounds: int = 20) -> PipelineModel | None:
    """Fit a model to whole-number labels; None if no row has both a text and a label."""
    known = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("_text"), F.col(label).cast("int").alias("_label"))
    least = known.agg(F.min("_label")).first()[0]
    if least is None:
        return None
    stages = [RegexTokenizer(inputCol="_text", outputCol="_words", pattern=TOKENS, gaps=False),
              HashingTF(inputCol="_words", outputCol="_counts", numFeatures=buckets),
              LogisticRegression(featuresCol="_counts", labelCol="_class", predictionCol="_best", probabilityCol="_shares", rawPredictionCol="_scores",
                                 family="multinomial", maxIter=rounds, regParam=1e-6, standardization=False),
              SQLTransformer(statement=f"SELECT *, CAST(_best AS INT) + {least} AS _learned FROM __THIS__")]
    return Pipeline(stages=stages).fit(known.withColumn("_class", (F.col("_label") - least).cast("double")))


def learned_labels(rows: DataFrame, model: PipelineModel, text: str = "text", out: str = "label") -> DataFrame:
    """Add the model's label of each text as ``out``, in place of a column of that name; a null text has none."""
    kept = [c for c in rows.columns if c != out]
    named = model.transform(rows.withColumn("_text", F.coalesce(F.col(text), F.lit(""))))
    return named.select(*kept, F.when(F.col(text).isNotNull(), F.col("_learned")).alias(out))


def label_table(rows: DataFrame, true: str, learned: str) -> DataFrame:
    """(true label, learned label, n, accuracy): how often each learned label meets each true one, and the share of equal ones."""
    pairs = rows.groupBy(F.col(true).alias("true_label"), F.col(learned).alias("learned_label")).agg(F.count(F.lit(1)).alias("n"))
    right, every = F.when(F.col("true_label") == F.col("learned_label"), F.col("n")).otherwise(0), Window.partitionBy()
    return pairs.withColumn("accuracy", F.sum(right).over(every) / F.sum("n").over(every))
