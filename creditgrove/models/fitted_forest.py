"""Random forest training with Spark ML, and a wrapper for models saved in the Spark ML format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import cached
from creditgrove.models.base import Forest
from creditgrove.models.features import feature_vector
from creditgrove.operators.columns import block_filter_pushdown
from creditgrove.schema import CLASSES, FEATURES, LABEL


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use Gini impurity, bootstrap sampling and sqrt feature subsampling."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42


DEFAULT_FOREST_SETTINGS = ForestSettings()


class FittedForest(Forest):
    """A two-stage Spark ML pipeline model: a vector assembler, which defines the feature order, and a random forest."""

    def __init__(self, model: PipelineModel) -> None:
        self.model = model
        assembler, self.classifier = model.stages
        self.name = self.classifier.uid
        self.features = tuple(name.lower() for name in assembler.getInputCols())

    @property
    def num_trees(self) -> int:
        return self.classifier.getNumTrees

    @property
    def num_classes(self) -> int:
        """The highest label in the training data plus one."""
        return self.classifier.numClasses

    @property
    def importances(self) -> dict[str, float]:
        """The normalised Gini importance of each feature."""
        return dict(
            zip(self.features, self.classifier.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).overwrite().save(path)

    def _with_votes(self, rows: DataFrame) -> DataFrame:
        classifier = (
            self.classifier.copy()
            .setFeaturesCol("_vector")
            .setRawPredictionCol("_votes")
        )
        classifier.setProbabilityCol("").setPredictionCol("")
        vector = array_to_vector(feature_vector(self.features, strict=True))
        scored_df = classifier.transform(rows.withColumn("_vector", vector))
        unseen_class_padding = F.array_repeat(
            F.lit(0.0), len(CLASSES) - self.num_classes
        )
        votes = F.concat(vector_to_array(F.col("_votes")), unseen_class_padding)
        return block_filter_pushdown(
            scored_df.withColumn("votes", votes).drop("_vector", "_votes"), ["votes"]
        )

    def _vote_total(self) -> Column:
        # On very small datasets, a tree can draw an empty bootstrap sample and contribute no votes.
        return sum(F.col("votes")[code] for code in CLASSES)


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    features: Sequence[str] = FEATURES,
    weight: str | None = None,
) -> FittedForest:
    """Fit a random forest, optionally weighted by a column. All input rows must be usable for training.

    Category codes are treated as continuous features. A given seed is reproducible only if the input partitioning
    and row order are unchanged.
    """
    classifier = RandomForestClassifier(
        labelCol=LABEL,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
    )
    columns = [*features, LABEL]
    if weight:
        classifier.setWeightCol(weight)
        columns.append(weight)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # Cache the input: Spark ML scans it four times before persisting its own binned copy.
    with cached(df.select(*columns)) as train_df:
        if train_df.isEmpty():
            raise ValueError("there are no usable rows to fit a forest on")
        return FittedForest(Pipeline(stages=[assembler, classifier]).fit(train_df))
