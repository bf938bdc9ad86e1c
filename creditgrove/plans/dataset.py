"""Access to the directory of Parquet tables that the queries read."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditgrove.execution import repartition_small_scan
from creditgrove.models.features import filter_usable_rows
from creditgrove.models.node_forest import NodeForest
from creditgrove.operators.encoding import CodeBook, parse_measures
from creditgrove.operators.requests import cast_features
from creditgrove.schema import (
    CLASSES,
    LINE_TYPES,
    NUMERIC_FEATURES,
    MESSAGE_TYPES,
    OUTCOME_TYPES,
)
from creditgrove.session import apply_sql_defaults
from creditgrove.sources import files
from creditgrove.sources.csv_files import write_csv
from creditgrove.sources.feeds import replay_by_arrival
from creditgrove.sources.scratch import materialize, new_scratch_path
from creditgrove.sources.tables import BYTES_PER_BATCH, read_table, stream_table
from creditgrove.sources.topics import FolderTopic

LIVE, CANDIDATE = "live", "candidate"

_STREAMED_TYPES = {
    "request_messages": MESSAGE_TYPES,
    "request_outcomes": OUTCOME_TYPES,
    "record_lines": LINE_TYPES,
}


class Dataset:
    """A directory with one ``<table>.parquet`` file or subdirectory per table. Applies session defaults on creation."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_sql_defaults(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning."""
        return read_table(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table, repartitioning it across all cores if it is too small for the scan to split."""
        return repartition_small_scan(self.scan(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        return stream_table(self.spark, self.path(name), _STREAMED_TYPES[name])

    def as_csv(self, name: str) -> str:
        """Export a table to scratch space as CSV with a header, for file-based jobs, and return the path."""
        path = new_scratch_path(self.spark, name)
        write_csv(self.table(name), path)
        return path

    def topic(self, batches: int = 1) -> FolderTopic:
        """Return the message log as a topic with micro-batches capped at ``BYTES_PER_BATCH`` and 1 / batches of the log.

        Micro-batches read whole files, so a log with fewer files than batches is first copied into smaller files.
        """
        path = self.path("request_messages")
        messages_df = FolderTopic(self.spark, path).read()
        if len(messages_df.inputFiles()) < batches:
            path = new_scratch_path(self.spark, "topic")
            messages_df.write.option(
                "maxRecordsPerFile", -(-messages_df.count() // batches)
            ).parquet(path)
        return FolderTopic(
            self.spark,
            path,
            min(BYTES_PER_BATCH, files.size(self.spark, path) // batches + 1),
        )

    def arrivals(self, *names: str) -> Iterator[list[DataFrame]]:
        """Replay tables as streams by ``arrived_at``, yielding the streams after each period's rows are added."""
        total_bytes = sum(files.size(self.spark, self.path(name)) for name in names)
        return replay_by_arrival(
            [self.table(name) for name in names],
            periods=max(-(-total_bytes // BYTES_PER_BATCH), 2),
        )

    def measured_records(self) -> DataFrame:
        """Return the raw records with string-typed numeric features parsed as floats."""
        return parse_measures(self.table("credit_records"))

    def stored_measures(self, *keep: str) -> DataFrame:
        """Materialize the ``keep`` columns and parsed numeric features in scratch space for multi-pass jobs."""
        return materialize(
            self.measured_records().select(*keep, *NUMERIC_FEATURES), "measures"
        )

    def usable_training_rows(self, classes: Sequence[int] = CLASSES) -> DataFrame:
        """Return the training rows that are valid for model fitting."""
        return filter_usable_rows(self.table("training_rows"), classes)

    def typed_requests(self) -> DataFrame:
        """Return the scoring requests with features cast to numeric types, without imputing missing values."""
        return cast_features(self.table("score_requests"))

    def codes(self) -> CodeBook:
        """Load the category code lookup tables."""
        return CodeBook.from_table(self.scan("category_codes"))

    def forest(self, name: str = LIVE) -> NodeForest:
        """Load a saved forest model by name."""
        return NodeForest.from_table(self.scan("forest_nodes"), name)


class TrainingDataset(Dataset):
    """A dataset for queries that fit a model.

    A random forest's bootstrap samples depend on input partitioning, so these tables are never repartitioned,
    regardless of size.
    """

    def table(self, name: str) -> DataFrame:
        return self.scan(name)
