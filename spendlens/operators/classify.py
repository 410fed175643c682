"""Predicting product categories for lines whose category is missing.

A multinomial naive Bayes model over hashed words and word pairs of the
cleaned description is trained with Spark ML on every labelled line; training
is a distributed aggregation of term counts per category, so it scales with
the line table. Lines whose category is NULL, empty or ``general`` get the
most probable category and its probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.names import clean_product_name, strip_ws
from spendlens.sources.tables import SpendTables


def is_labelled(category: Column) -> Column:
    return category.isNotNull() & (category != "") & (F.lower(category) != "general")


def category_label(category: Column) -> Column:
    return F.lower(strip_ws(category))


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.lower(clean_product_name(F.col("description"))))


@dataclass(frozen=True)
class CategoryModel:
    """A fitted feature pipeline and classifier with its label names."""

    pipeline: PipelineModel
    labels: list[str]


def _features() -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
    ]


def train_category_model(labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.5) -> CategoryModel:
    """Fit the classifier on lines carrying a ``label`` column."""
    indexer = StringIndexer(inputCol="label", outputCol="_label", handleInvalid="skip").fit(labelled)
    stages = [
        *_features(),
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial",
                   probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(_text(labelled)))
    return CategoryModel(model, list(indexer.labels))


def predict_categories(model: CategoryModel, lines: DataFrame) -> DataFrame:
    """``predicted_category`` and its probability ``score`` for each line."""
    scored = model.pipeline.transform(_text(lines))
    scored = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=model.labels).transform(scored)
    return scored.withColumn("score", F.array_max(vector_to_array(F.col("_prob"))))


def category_classifier(t: SpendTables) -> DataFrame:
    """Predicted category for every line whose category is missing or General."""
    li = t.line_items
    labelled = li.where(is_labelled(F.col("category"))).withColumn("label", category_label(F.col("category")))
    model = train_category_model(labelled)
    unlabelled = li.where(~is_labelled(F.col("category")))
    return predict_categories(model, unlabelled).select("line_id", "predicted_category", "score")
