"""Message topic records: Kafka subscription, stored topic tables and their replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.sources.files import file_stream

WORD_TOPIC = "word-topic"

# The Kafka source's record schema.
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def kafka_source(spark: SparkSession, servers: str, topic: str = WORD_TOPIC,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to one topic as a stream with the Kafka source's schema.

    Offsets read are recorded in the query's checkpoint, so a restart resumes after
    them. Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Topic records landed as a Parquet table with the Kafka source's schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def topic_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay landed topic records as a stream; files arrive in modification-time order."""
    return file_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger=max_files_per_trigger)
