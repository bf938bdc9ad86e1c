"""Individual model lifecycle steps: train, save, load, score and serve."""

from pyspark.sql import DataFrame, SparkSession

from creditgrove.execution import create_local_dataframe
from creditgrove.jobs.serve import run_scoring_service
from creditgrove.models.base import SCORE_COLUMNS
from creditgrove.models.fitted_forest import fit_forest
from creditgrove.models.metrics import accuracy_by
from creditgrove.models.store import load_forest, load_nodes
from creditgrove.plans.dataset import CANDIDATE, Dataset, TrainingDataset
from creditgrove.schema import OFFSET_COLUMNS
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import read_table


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all usable training rows and return its normalized Gini feature importances."""
    forest = fit_forest(TrainingDataset(spark, data_dir).usable_training_rows())
    return create_local_dataframe(
        spark, forest.importances.items(), "column_name string, importance double"
    )


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest, and return the saved trees as a node table."""
    nodes = load_nodes(spark, _train_and_save_model(spark, data_dir)).to_table(spark)
    return nodes.drop("model_name")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate model by path and measure its accuracy on the usable training rows."""
    data = Dataset(spark, data_dir)
    forest = load_forest(spark, data.path("forest_nodes"), CANDIDATE)
    return accuracy_by(forest.score(data.usable_training_rows()), "model_name")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable training rows with the live model, returning features, votes, probabilities and predictions."""
    data = Dataset(spark, data_dir)
    return (
        data.forest()
        .score(data.usable_training_rows())
        .select("row_id", "features", "votes", *SCORE_COLUMNS)
    )


def stream_score_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service over the whole topic with a newly trained model in Spark ML's format."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "service")
    model_path = _train_and_save_model(spark, data_dir)
    run_scoring_service(
        data.topic(),
        model_path,
        f"{output_dir}/predictions",
        f"{output_dir}/checkpoint",
        every=None,
    )
    return read_table(spark, f"{output_dir}/predictions").select(
        *OFFSET_COLUMNS, "request_id", *SCORE_COLUMNS
    )


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "model")
    fit_forest(TrainingDataset(spark, data_dir).usable_training_rows()).save(
        spark, path
    )
    return path
