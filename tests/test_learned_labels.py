"""Labels learned from texts: held-out accuracy, the saved model, and odd rows. Posts of built tables are made up."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel

from postlens.operators.learned_labels import fit_labels, learned_labels
from postlens.plans import lexicon_jobs
from postlens.plans.common import current, labelled, lexicon


def test_labels_of_held_out_posts(spark, sf01, tmp_path):
    posts = labelled(current(spark, sf01).where("text is not null"), lexicon(spark, sf01), clean=False)
    posts = posts.selectExpr("post_id", "text", "label true_label").cache()
    folder = str(tmp_path)
    rows = lexicon_jobs.train_sentiment(posts, folder).collect()
    held = [r for r in rows if r.held_out]
    assert {r.post_id for r in rows} == {r.post_id for r in posts.collect()} and all(r.held_out == (r.post_id % 5 == 0) for r in rows)
    accuracy = sum(r.label == r.true_label for r in held) / len(held)
    assert accuracy > 0.9
    report = spark.read.parquet(f"{folder}/report").collect()
    assert {(r.true_label, r.learned_label): r.n for r in report} == {
        (t, p): n for t in (-1, 0, 1) for p in (-1, 0, 1) if (n := sum((r.true_label, r.label) == (t, p) for r in held))}
    assert all(abs(r.accuracy - accuracy) < 1e-12 for r in report)
    again = learned_labels(posts.drop("true_label"), PipelineModel.load(f"{folder}/model")).collect()
    assert {r.post_id: r.label for r in again} == {r.post_id: r.label for r in rows}


def test_learns_words_and_signs(spark):
    rng = random.Random(2)
    word = lambda: f"word{rng.randint(0, 50)}"
    rows = [(f"{word()} {mark} {word()}!!", label, "x") for _ in range(60) for mark, label in ((":)", 7), ("bad", 5), ("plain", 6))]
    known = spark.createDataFrame([*rows, (None, 5, "x"), ("no label", None, "x")], "text string, label int, words string")
    model = fit_labels(known)
    asked = spark.createDataFrame([("word3 :)",), ("BAD day",), ("plain",), ("",), (None,)], "text string")
    got = [r.label for r in learned_labels(asked, model).collect()]
    assert got[:3] == [7, 5, 6] and got[3] in (5, 6, 7) and got[4] is None


def test_one_label_and_no_rows(spark):
    one = spark.createDataFrame([("a b", 3), ("c", 3)], "text string, label int")
    assert [r.label for r in learned_labels(one, fit_labels(one)).collect()] == [3, 3]
    assert fit_labels(one.limit(0)) is None
