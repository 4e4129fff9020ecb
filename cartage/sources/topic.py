"""The truck event topic, backed by either Kafka or text files.

Both backends produce streams with the ``schemas.TOPIC_RECORDS`` schema, so the streaming jobs are
independent of the source. The Kafka backend requires Spark's Kafka connector on the classpath.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.runtime import get_parallelism

DEFAULT_TOPIC = "gpscamiones"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker."""

    servers: str
    name: str = DEFAULT_TOPIC
    # The maximum number of records per micro-batch when catching up on a backlog.
    batch_records: int = 50_000_000

    def reader_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate the loss of unread records."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.batch_records),
        }

    def writer_options(self) -> dict[str, str]:
        """Return sink options that require all in-sync replicas to acknowledge each message."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, using all cores even if the topic has few partitions."""
        reader = spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_columns(
            reader.option("minPartitions", get_parallelism(spark)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Send each ``valor`` as a UTF-8 message without a key."""
        messages.select(F.col("valor").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line, for deployments without a Kafka broker."""

    folder: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as files arrive. As with Kafka, messages that expire before being read are skipped."""
        return _from_text_files(
            spark.readStream.option("ignoreMissingFiles", True).text(self.folder)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory as a batch DataFrame."""
        return _from_text_files(spark.read.text(self.folder))

    def publish(self, messages: DataFrame) -> None:
        """Append each ``valor`` as a line of UTF-8 text."""
        messages.select("valor").write.mode("append").text(self.folder)


Topic = KafkaTopic | FolderTopic


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    return records.select(
        F.col("offset").alias("posicion"),
        F.col("partition").cast("bigint").alias("particion"),
        F.col("timestamp").alias("recibido_en"),
        F.col("value").cast("string").alias("valor"),
    )


def _from_text_files(lines: DataFrame) -> DataFrame:
    """Map lines to topic records with a null offset and partition, using file modification time as arrival time."""
    null_bigint = F.lit(None).cast("bigint")
    return lines.select(
        null_bigint.alias("posicion"),
        null_bigint.alias("particion"),
        F.col("_metadata.file_modification_time").alias("recibido_en"),
        F.col("value").alias("valor"),
    )
