"""Topic classification of articles from their words.

Features are the tokenizer's words of title and description, hashed into a
fixed-width term-frequency vector (``HashingTF``) and IDF-weighted; the model
is complement Naive Bayes, which copes better than the multinomial form
with topics of unequal size.  Training is one distributed aggregation per
stage (document frequencies, then per-class term sums), so its cost grows
linearly with the corpus and the model size is fixed by the hash width and
the number of topics, not by the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import word_total, words
from wordtally.operators.counts import latest_deliveries
from wordtally.session import run_folder

NUM_FEATURES = 1 << 18


@dataclass
class TopicModel:
    model: PipelineModel
    held_out_accuracy: float | None
    held_out_rows: int


def with_features_input(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    return df.withColumn("words", words(text)).withColumn(
        "n_words", word_total("description"))


def topic_model(smoothing: float = 1.0) -> Pipeline:
    """Topic codes are indexed to 0..k-1 for the model and mapped back after prediction."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="complement"),
    ])


def _with_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    return back.transform(scored).withColumn("predicted_label", F.col("predicted_code").cast("bigint"))


def train(articles: DataFrame, categories: DataFrame, model_path: str | None = None,
          held_out: F.Column | None = None) -> tuple[TopicModel, DataFrame]:
    """Fit on known rows outside ``held_out``; return the model and the prepared latest rows.

    ``held_out`` is a boolean column over the rows (default: ``article_id % 5 == 0``).
    The rows are prepared once and stored under the session's checkpoint folder, since
    every step of the fit, the test and later predictions read them.
    """
    held_out = held_out if held_out is not None else (F.col("article_id") % 5 == 0)
    needed = articles.select("article_id", "ingested_at", "title", "description", "label")
    prepared = run_folder(articles.sparkSession, "topic-rows")
    with_features_input(latest_deliveries(needed)).write.parquet(prepared)
    rows = articles.sparkSession.read.parquet(prepared)
    known_labels = categories.select("label").distinct()
    known = rows.join(known_labels, "label", "left_semi")
    known = known.withColumn("held_out", held_out)
    model = topic_model().fit(known.where(~F.col("held_out")))
    if model_path:
        model.write().overwrite().save(model_path)
    test = known.where(F.col("held_out") & (F.col("n_words") > 0))
    scored = _with_labels(model, model.transform(test)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("acc")).collect()[0]
    fitted = TopicModel(model, scored["acc"], int(scored["n"]))
    if model_path:
        # The held-out figures are kept beside the saved model.
        spark = articles.sparkSession
        spark.createDataFrame([(fitted.held_out_accuracy, fitted.held_out_rows)],
                              "held_out_accuracy double, held_out_rows bigint") \
             .write.mode("overwrite").parquet(model_path.rstrip("/") + "_metrics")
    return fitted, rows


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``[article_id, predicted_label]`` for prepared rows."""
    return _with_labels(model, model.transform(rows)).select("article_id", "predicted_label")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
