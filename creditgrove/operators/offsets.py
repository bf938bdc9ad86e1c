"""Detection of lost messages from gaps in a topic's offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are unique within a partition, so a block of 2**18 consecutive offsets has at most that many rows.
BLOCK_BITS = 18


def lost_offset_ranges(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return one row per gap in a partition's offsets, with the send times of the messages before and after it.

    A topic partition can be too large for one task, so adjacent messages are compared within blocks of offsets. Gaps
    between blocks are detected from one summary row per block, which holds its first and last message.
    """
    offset = F.col("msg_offset")
    block_window = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    bucketed = messages.select(
        "partition_id",
        "msg_offset",
        "sent_at",
        F.shiftright(offset, block_bits).alias("block"),
    )
    message = F.struct("msg_offset", "sent_at")
    intra_block_pairs = bucketed.select(
        "partition_id",
        F.lag(message).over(block_window).alias("before"),
        message.alias("after"),
    )

    block_bounds = bucketed.groupBy("partition_id", "block").agg(
        F.struct(
            F.min(offset).alias("msg_offset"),
            F.min_by("sent_at", offset).alias("sent_at"),
        ).alias("after"),
        F.struct(
            F.max(offset).alias("msg_offset"),
            F.max_by("sent_at", offset).alias("sent_at"),
        ).alias("last"),
    )
    partition_window = Window.partitionBy("partition_id").orderBy("block")
    inter_block_pairs = block_bounds.select(
        "partition_id", F.lag("last").over(partition_window).alias("before"), "after"
    )

    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .selectExpr(
            "partition_id",
            "before.msg_offset + 1 AS first_lost",
            "after.msg_offset - 1 AS last_lost",
            "after.msg_offset - before.msg_offset - 1 AS lost_count",
            "before.sent_at AS sent_before",
            "after.sent_at AS sent_after",
        )
        .where("lost_count > 0")
    )
