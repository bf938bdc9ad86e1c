"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditgrove.sources import files


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return (
        f"{_get_shared_dir(spark).rstrip('/')}/creditgrove/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed once and survives executor loss.

    The files are deleted when the application exits.
    """
    return RotatingScratchSpace().materialize(df, prefix)


class RotatingScratchSpace:
    """Scratch space in which each materialized DataFrame replaces the previous one. At most two exist at once."""

    def __init__(self) -> None:
        self._previous_copy = None

    def materialize(self, df: DataFrame, prefix: str) -> DataFrame:
        """Write ``df`` to scratch space and read it back, deleting this instance's previous copy after the write."""
        path = new_scratch_path(df.sparkSession, prefix)
        df.write.parquet(path)
        file_system, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
        file_system.deleteOnExit(hadoop_path)
        if self._previous_copy is not None:
            file_system.delete(self._previous_copy, True)
        self._previous_copy = hadoop_path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditgrove-"))
    return sc.getCheckpointDir()
