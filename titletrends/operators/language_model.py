"""A learned title-language labeller trained on the languages hits declare.

Character n-grams of the lower-cased, trimmed title (padded at word edges) and
its words are hashed into a sparse vector and fed to multinomial Naive Bayes.
Training is one distributed aggregation of feature counts per label and
prediction is a per-row dot product, both inside the JVM, so the model scales
with the data and needs no per-row Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 14


def title_features(title: str | Column = "title", orders: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Words plus character n-grams of each word (with edge markers) of the title.

    Lower-casing and trimming first make the features, and so the prediction,
    independent of case and surrounding white space.
    """
    col = F.col(title) if isinstance(title, str) else title
    # Null-safe, because the optimizer may evaluate features before a title filter.
    words = F.regexp_extract_all(F.lower(F.trim(F.coalesce(col, F.lit("")))),
                                 F.lit(r"(\p{L}+)"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("^"), w, F.lit("$")))
    grams = [F.flatten(F.transform(padded, _char_grams(k))) for k in orders]
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), *grams)


def _char_grams(k: int):
    """One-argument lambda (Spark reads a second argument as the element index)."""
    def grams(word: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(word) - k + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(word, i, k))
    return grams


def train(labelled: DataFrame, title: str = "title", label: str = "code",
          smoothing: float = 0.1) -> PipelineModel:
    """Fit the labeller on rows with a title and a declared language code."""
    data = labelled.where(F.col(title).isNotNull() & F.col(label).isNotNull()) \
        .select(title_features(title).alias("_features"), F.col(label).alias("_label_text"))
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label")
    hashing = HashingTF(inputCol="_features", outputCol="_vector", numFeatures=NUM_FEATURES)
    bayes = NaiveBayes(featuresCol="_vector", labelCol="_label", predictionCol="_pred",
                       smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, hashing, bayes]).fit(data)


def predict(model: PipelineModel, rows: DataFrame, title: str = "title",
            out: str = "language") -> DataFrame:
    """Label every row with a title by the most likely code seen in training."""
    labels = model.stages[0].labels
    with_features = rows.where(F.col(title).isNotNull()) \
        .withColumn("_features", title_features(title))
    scored = PipelineModel(stages=model.stages[1:]).transform(with_features)
    decoded = IndexToString(inputCol="_pred", outputCol=out, labels=labels).transform(scored)
    return decoded.drop("_features", "_vector", "rawPrediction", "probability", "_pred")
