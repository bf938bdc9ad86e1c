"""Common interface for random forest models, independent of storage format."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.models.features import feature_vector
from creditgrove.operators.columns import require_columns
from creditgrove.schema import CLASSES, PROBABILITY_COLUMNS

SCORE_COLUMNS = (*PROBABILITY_COLUMNS, "prediction")


class Forest(ABC):
    """A random forest classifier that predicts credit classes.

    Attributes:
        name: Value written to the ``model_name`` column of scored rows.
        features: Input column names, in feature vector order.
    """

    name: str
    features: tuple[str, ...]

    @property
    @abstractmethod
    def num_trees(self) -> int:
        """The number of trees."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest, overwriting any existing model at ``path``."""

    @abstractmethod
    def _with_votes(self, df: DataFrame) -> DataFrame:
        """Add the per-class ``votes`` array to a DataFrame with a ``features`` column."""

    def _vote_total(self) -> Column:
        return F.lit(self.num_trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame without a shuffle. A null or NaN feature fails the job.

        Preserves all input columns except existing scores. Adds the ``features`` vector, ``votes`` (leaf class
        probabilities summed over the trees), ``probability_0`` to ``probability_3``, ``prediction`` (the most
        probable class, with ties going to the lowest) and ``model_name``.
        """
        require_columns(df, self.features, f"the input of model {self.name}")
        unscored_df = df.drop("votes", *SCORE_COLUMNS, "model_name")
        votes_df = self._with_votes(
            unscored_df.withColumn("features", feature_vector(self.features))
        )
        probabilities = {
            name: F.col("votes")[label] / self._vote_total()
            for label, name in zip(CLASSES, PROBABILITY_COLUMNS)
        }
        prediction = (
            F.array_position(
                F.array(*PROBABILITY_COLUMNS), F.greatest(*PROBABILITY_COLUMNS)
            )
            - 1
        )
        return votes_df.withColumns(probabilities).withColumns(
            {"prediction": prediction.cast("int"), "model_name": F.lit(self.name)}
        )
