"""Topic classifier: every article gets a known topic; held-out accuracy; saved model reloads."""

import os
import tempfile

from pyspark.sql import functions as F

from wordtally.operators import classify
from wordtally.plans.tables import load


def test_classifier_quality_and_reuse(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    articles = load(spark, base, "articles")
    categories = load(spark, base, "categories")
    path = os.path.join(tempfile.mkdtemp(prefix="wordtally-model-"), "model")
    fitted, rows = classify.train(articles, categories, model_path=path)
    assert fitted.held_out_rows >= 1000 and fitted.held_out_accuracy >= 0.8
    pred = classify.predict(classify.load_model(path), rows)
    assert pred.count() == articles.select("article_id").distinct().count()
    known = {r.label for r in categories.collect()}
    assert {r.predicted_label for r in pred.select("predicted_label").distinct().collect()} <= known
    assert pred.where(F.col("predicted_label").isNull()).count() == 0
