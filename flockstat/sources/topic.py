"""The message topic: reading it as a stream and publishing records to it.

On a cluster the topic is Kafka (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` options).  The same jobs run on a
folder of files with the topic's columns (``key, value, topic, partition,
offset, timestamp``), which is how they are exercised without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flockstat import schemas


def read_topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the message topic as a streaming DataFrame with the topic's columns."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schemas.MESSAGES)
    return reader.load(path) if path is not None else reader.load()


@dataclass
class MessageSink:
    """Where topic records go: a Kafka topic, or a folder of files keyed by batch."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def write(self, records: DataFrame, key: str) -> None:
        """Publish ``records`` (``topic, partition, key, value``).

        File sinks write one folder per ``key`` and replace it when the same key
        is written again, so a retried batch publishes exactly once.  Kafka
        delivery is at least once, as Kafka producers are.
        """
        if self.fmt == "kafka":
            records.write.format("kafka").options(**self.options).save()
            return
        records.write.mode("overwrite").format(self.fmt).options(**self.options).save(f"{self.path}/batch={key}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published to a file sink so far."""
        return spark.read.format(self.fmt).load(self.path).drop("batch")
