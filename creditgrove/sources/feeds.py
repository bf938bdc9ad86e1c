"""Replay logged feeds as streams in arrival order."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import stream_table


def replay_by_arrival(
    logs: Sequence[DataFrame], periods: int
) -> Iterator[list[DataFrame]]:
    """Append each log to a directory one ``arrived_at`` period at a time, yielding the streams after each period.

    All logs share the same period boundaries, chosen for roughly equal row counts. Files within a period are
    unordered, so the streams read each period as one micro-batch. The number of periods therefore controls batch size.
    """
    spark = logs[0].sparkSession
    arrival_minute = F.expr(
        "double(unix_date(date(arrived_at))) * 1440 + hour(arrived_at) * 60 + minute(arrived_at)"
    )
    logs_with_minute = [log.withColumn("_minute", arrival_minute) for log in logs]
    minutes_df = reduce(
        DataFrame.union, (log.select("_minute") for log in logs_with_minute)
    )
    boundaries = sorted(
        set(
            minutes_df.approxQuantile(
                "_minute", [i / periods for i in range(1, periods)], 0.1 / periods
            )
        )
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *(boundaries or [0.0]), math.inf],
        inputCol="_minute",
        outputCol="_period",
    )

    feeds = [
        (log, new_scratch_path(spark, "feed"))
        for log in map(bucketizer.transform, logs_with_minute)
    ]
    for log, feed_dir in feeds:
        log.write.partitionBy("_period").parquet(f"{feed_dir}/periods")
    staged_dfs = [
        spark.read.schema(log.schema).parquet(f"{feed_dir}/periods")
        for log, feed_dir in feeds
    ]
    for period in range(len(bucketizer.getSplits()) - 1):
        for staged_df, (_, feed_dir) in zip(staged_dfs, feeds):
            period_df = staged_df.where(F.col("_period") == period).drop(
                "_minute", "_period"
            )
            period_df.write.parquet(f"{feed_dir}/delivered", mode="append")
        yield [
            stream_table(
                spark, f"{feed_dir}/delivered", dict(log.dtypes), bytes_per_batch=None
            )
            for log, (_, feed_dir) in zip(logs, feeds)
        ]
