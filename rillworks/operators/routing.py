"""Classify messages by topic from their text, using multinomial naive Bayes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, floor, lit, log2, size

from rillworks.functions.text import nonempty_words
from rillworks.workspace import checkpointed


def train_router(
    examples: DataFrame, num_features: int = 2**16, smoothing: float = 0.1
) -> PipelineModel | None:
    """Train a model that predicts ``topic`` from ``text``. Return ``None`` if there are no examples.

    Words are hashed into ``num_features`` features, so model size is independent of the vocabulary, and training is
    a single pass in which each task computes partial sums over its own rows.
    """
    examples = checkpointed(examples.select("topic", "text"))
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="topic", outputCol="label").fit(examples)
    stages = [
        RegexTokenizer(
            inputCol="terms", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=smoothing, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(_with_terms(examples)))


def predict_topics(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the topic ``predicted`` from each message's ``text``, or null if there is no model. Does not shuffle."""
    if model is None:
        return messages.withColumn("predicted", lit(None).cast("string"))
    return model.transform(_with_terms(messages)).select(*messages.columns, "predicted")


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the text plus a token for its length bucket, since text length varies by topic."""
    length_bucket = floor(2 * log2(size(nonempty_words("text"))))
    return df.withColumn("terms", concat_ws(" length", "text", length_bucket))
