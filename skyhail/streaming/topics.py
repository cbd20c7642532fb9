"""Message topics, backed by Kafka or by a directory of Parquet files that emulates it.

Both backends read and write the same message schema, so a job switches between them by changing
the topic address.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skyhail import folders
from skyhail.schemas import MESSAGE
from skyhail.sources.versions import VersionedFolder
from skyhail.streaming.running import TriggerConfig
from skyhail.streaming.sinks import get_checkpoint_path

KAFKA_SCHEME = "kafka://"

# Maps Kafka source column names to message schema column names.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}

# Spark cannot set the timestamp of a Kafka record, so msg_time is sent in this header.
TIME_HEADER = "msg_time_micros"

# The msg_time_type of a producer-assigned timestamp (Kafka's CreateTime).
CREATE_TIME_TYPE = 0

# A batch reads at least one whole file, so this caps the minimum batch size.
MESSAGES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. As in Kafka, offsets increase but may have gaps."""

    path: str
    partitions: int = 8

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGE).parquet(self.path)

    def stream(self, spark: SparkSession, trigger: TriggerConfig) -> DataFrame:
        """Stream the topic from the earliest message in bounded batches."""
        reader = spark.readStream.schema(MESSAGE)
        reader = reader.option("maxBytesPerTrigger", trigger.batch_bytes(spark))
        return reader.parquet(folders.to_glob_pattern(spark, self.path))

    def reserve_times(self, spark: SparkSession, count: int) -> int:
        """Return the start of ``count`` millisecond timestamps, from now and after any in use."""
        return _next_timestamp_ms(self._greatest(spark, "unix_millis(msg_time)"))

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of msg_key, msg_value and msg_time, ordered by their unique ``sequence``.

        Offsets are ``sequence`` shifted past the topic's last offset, avoiding a sort or shuffle.
        """
        last_offset = self._greatest(messages_df.sparkSession, "msg_offset")
        [(min_sequence,)] = messages_df.agg(F.min("sequence")).collect()
        start_offset = 0 if last_offset is None else last_offset + 1
        position_columns = {
            "msg_offset": col("sequence") - (min_sequence or 0) + start_offset,
            "msg_partition": pmod(xxhash64("sequence"), lit(self.partitions)),
        }
        self.append(self._addressed(messages_df.withColumns(position_columns)))

    def append(self, messages_df: DataFrame) -> None:
        """Append fully populated messages unchanged."""
        if folders.is_stream_output(messages_df.sparkSession, self.path):
            raise ValueError(
                f"a stream writes {self.path}; readers would not see other messages"
            )
        writer = messages_df.to(MESSAGE).write.option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        )
        writer.mode("append").parquet(self.path)

    def forward(
        self,
        stream_df: DataFrame,
        trigger: TriggerConfig,
        checkpoint_path: str | None = None,
    ) -> StreamingQuery:
        """Write a message stream to this topic exactly once, preserving partitions and offsets."""
        writer = trigger.writer(
            self._addressed(stream_df),
            checkpoint_path or get_checkpoint_path(self.path),
        )
        return writer.start(
            self.path, format="parquet", maxRecordsPerFile=MESSAGES_PER_FILE
        )

    def _addressed(self, messages_df: DataFrame) -> DataFrame:
        metadata_columns = {
            "topic": lit(self.name),
            "msg_time_type": lit(CREATE_TIME_TYPE),
        }
        return messages_df.withColumns(metadata_columns).to(MESSAGE)

    def _greatest(self, spark: SparkSession, expression: str) -> int | None:
        if not folders.exists(spark, self.path):
            return None
        return self.read(spark).selectExpr(f"max({expression})").first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector; delivery is at least once."""

    servers: str
    name: str

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate missing offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession, trigger: TriggerConfig) -> DataFrame:
        """Stream the topic from the earliest message in bounded batches."""
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", trigger.batch_messages(spark)).load()
        )

    def reserve_times(self, spark: SparkSession, count: int) -> int:
        """Return the start of ``count`` millisecond timestamps, from now and after any in use.

        The high-water mark is stored in the warehouse directory to avoid a full topic scan.
        """
        path = folders.join_path(
            spark.conf.get("spark.sql.warehouse.dir"), "_topics", self.name
        )
        reservation_log = VersionedFolder(spark, path)
        base_version = reservation_log.current()
        start_ms = _next_timestamp_ms(base_version.details.get("last_millisecond"))
        reservation_log.publish(base_version, [], last_millisecond=start_ms + count - 1)
        return start_ms

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of msg_key, msg_value and msg_time, in ``sequence`` order per task."""
        records_df = to_kafka(messages_df.sortWithinPartitions("sequence"))
        records_df.write.format("kafka").options(**self.write_options()).save()

    def forward(
        self,
        stream_df: DataFrame,
        trigger: TriggerConfig,
        checkpoint_path: str | None = None,
    ) -> StreamingQuery:
        """Write a message stream to this topic."""
        if checkpoint_path is None:
            raise ValueError("a stream into Kafka needs a folder for its progress")
        writer = trigger.writer(to_kafka(stream_df), checkpoint_path)
        return writer.format("kafka").options(**self.write_options()).start()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as Kafka and any other address as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address}")
    return KafkaTopic(servers, name)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the header timestamp over the broker's."""
    time_headers = f"filter(headers, header -> header.key = '{TIME_HEADER}')"
    header_timestamp = expr(
        f"timestamp_micros(try_cast(string(get({time_headers}, 0).value) AS bigint))"
    )
    timestamped_df = records_df.withColumn(
        "timestamp", coalesce(header_timestamp, "timestamp")
    )
    return timestamped_df.withColumnsRenamed(KAFKA_COLUMNS).to(MESSAGE)


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records."""
    time_header = f"named_struct('key', '{TIME_HEADER}', 'value', binary(string(unix_micros(msg_time))))"
    return messages_df.selectExpr(
        "msg_key AS key", "msg_value AS value", f"array({time_header}) AS headers"
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` columns with the key and value decoded as UTF-8."""
    return messages_df.selectExpr(
        "*",
        "make_valid_utf8(string(msg_key)) AS key_text",
        "make_valid_utf8(string(msg_value)) AS value_text",
    )


def _next_timestamp_ms(last_used_ms: int | None) -> int:
    return max(time.time_ns() // 1_000_000, (last_used_ms or 0) + 1)
