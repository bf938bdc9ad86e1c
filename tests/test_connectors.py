"""Tests for Kafka and Delta connector options. A stub records the calls; the dummy broker is never contacted."""

from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.jobs.predictions import inspect_table
from creditgrove.schema import MESSAGE_TYPES
from creditgrove.sources.topics import MESSAGES_PER_BATCH, KafkaTopic
from creditgrove.streaming.sinks import start_table

KAFKA_OPTIONS = {"format": "kafka", "kafka.bootstrap.servers": "broker.invalid:9092"}


class FakeReaderWriter:
    """Test double for Spark's batch and streaming readers and writers that records calls in ``settings``."""

    def __init__(self, df=None):
        self.settings, self.loaded = {}, df

    def options(self, **options):
        self.settings |= options
        return self

    def option(self, key, value):
        return self.options(**{key: value})

    def load(self, *path):
        return self.option("load", path).loaded

    def __getattr__(self, method_name):
        return lambda value=None, **kwargs: self.option(method_name, value or kwargs)


@pytest.fixture
def reader(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    positions = [(0, 5), (0, 9), (1, 0), (1, 2)]
    return FakeReaderWriter(
        create_local_dataframe(
            spark,
            [(None, b"{}", *pos, datetime.now(timezone.utc)) for pos in positions],
            schema,
        )
    )


@pytest.fixture
def topic(reader):
    return KafkaTopic(
        SimpleNamespace(read=reader, readStream=reader),
        "broker.invalid:9092",
        "requests",
    )


@pytest.fixture
def writer(reader, monkeypatch):
    recorder = FakeReaderWriter()
    for name in ("write", "writeStream"):
        monkeypatch.setattr(
            type(reader.loaded),
            name,
            property(lambda df: recorder.option("columns", df.columns)),
        )
    return recorder


def test_publishing_to_kafka(topic, reader, writer):
    topic.publish(reader.loaded)
    assert writer.settings == KAFKA_OPTIONS | {
        "columns": ["key", "value"],
        "topic": "requests",
        "save": {},
    }


def test_subscribing_to_kafka(topic, reader):
    expected = KAFKA_OPTIONS | {
        "subscribe": "requests",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
    }
    for subscribe, starting_offsets in (
        (topic.stream, "earliest"),
        (lambda: topic.stream_from_latest("unused"), "latest"),
    ):
        assert dict(subscribe().dtypes) == MESSAGE_TYPES
        assert reader.settings == expected | {
            "startingOffsets": starting_offsets,
            "load": (),
        }


def test_kafka_lag_is_computed_from_offsets_without_reading_topic(spark, topic, reader):
    offsets = [
        '{"requests": {"0": 10, "1": 3}}',
        '{"requests": {"0": 8, "1": 3}}',
        '{"requests": {"0": 1}}',
    ]
    lag = topic.unread(F.lit(0), F.col("offsets"), F.lit(offsets[0]))

    assert create_local_dataframe(spark, zip(offsets), "offsets string").select(
        lag
    ).collect() == [(0,), (2,), (12,)]
    assert not reader.settings


def test_appending_to_and_inspecting_delta_table(reader, writer):
    start_table(
        reader.loaded.select("value"),
        "/table",
        "/progress",
        "0 seconds",
        table_format="delta",
    )
    preview = inspect_table(
        SimpleNamespace(read=reader), "/table", rows=3, table_format="delta"
    )

    assert writer.settings == {
        "columns": ["value"],
        "format": "delta",
        "path": "/table",
        "checkpointLocation": "/progress",
        "outputMode": "append",
        "trigger": {"processingTime": "0 seconds"},
        "start": {},
    }
    assert (
        reader.settings == {"format": "delta", "load": ("/table",)}
        and preview.count() == 3
    )
