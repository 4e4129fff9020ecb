"""Publish stored readings to the truck topic to replay history through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from cartage import schemas
from cartage.plans.silver import load_readings
from cartage.runtime import new_scratch_path
from cartage.sources.payloads import decode_records, encode_events
from cartage.sources.topic import FolderTopic, Topic


def publish_readings(readings: DataFrame, topic: Topic) -> None:
    """Publish one message per clean reading, skipping readings without a timestamp."""
    topic.publish(
        encode_events(
            readings.dropna(subset="fecha_hora").withColumnRenamed(
                "fecha_hora", "event_time"
            )
        )
    )


def publish_truck_events(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Publish the readings from a data directory as message files, and return the decoded messages."""
    topic = FolderTopic(export_dir or new_scratch_path(spark, "topic"))
    publish_readings(load_readings(spark, data_dir), topic)
    return decode_records(topic.read(spark)).select(
        "valor", "id_camion", "event_time", *schemas.TELEMETRY.names[2:-1]
    )
