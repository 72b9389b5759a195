"""Message sources for the streaming jobs.

Production reads a Kafka topic; the same envelope (string key and value,
topic, partition, offset, broker timestamp) also comes from Parquet captures
of a topic, which is how the jobs are replayed and tested without a broker.
Either way the jobs see the columns of ``farpoint.schema.MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farpoint.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from farpoint.session import ship_package

#: Offsets of a partition whose state is one row: 2^16.
BLOCK_BITS = 16


@dataclass
class TopicSource:
    """Where messages come from.

    ``kind="kafka"`` subscribes ``topics`` on ``servers`` from the earliest
    offset when no checkpoint exists (``max_per_trigger`` caps offsets per
    micro-batch).  ``kind="capture"`` streams Parquet files holding the message
    envelope from ``path`` (a folder or a glob), ``max_per_trigger`` files per
    micro-batch, and keeps only ``topics``.
    """

    kind: str
    path: str | None = None
    servers: str | None = None
    topics: list[str] = field(default_factory=list)
    max_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A streaming frame of messages with the envelope columns, restricted to the source's topics."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.servers)
                  .option("subscribe", ",".join(source.topics))
                  .option("startingOffsets", "earliest"))
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.load().select(
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
            F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"))
        return df
    if source.kind == "capture":
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if source.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.parquet(source.path).select(*MESSAGE_COLUMNS)
        if source.topics:
            df = df.where(F.col("msg_topic").isin(source.topics))
        return df
    raise ValueError(f"unknown source kind {source.kind!r}")


def capture_of_table(root: str, name: str = "topic_messages", topics: list[str] | None = None,
                     max_files: int | None = None) -> TopicSource:
    """A capture source over the named Parquet table under ``root``.

    A file source needs a folder or a pattern, so the single table file is
    addressed through a one-character class that matches only itself.
    """
    base = root.rstrip("/")
    return TopicSource("capture", path=f"{base}/{name}.parque[t]", topics=list(topics or []),
                       max_per_trigger=max_files, options={"basePath": base})


def once_per_message(stream: DataFrame) -> DataFrame:
    """Drop re-deliveries: each (topic, partition, offset) once, across all micro-batches, however late it comes again.

    The checkpointed state holds the spans of offsets seen, not the offsets.
    Messages fill a partition without gaps, so a block of 65,536 offsets ends up
    as one span, and a restart neither repeats nor loses messages.
    """
    ship_package(stream.sparkSession)
    # as a number, the time passes through the tasks unchanged in any time zone
    numbered = stream.select(*[F.unix_micros(c).alias(c) if c == "msg_ts" else F.col(c) for c in MESSAGE_COLUMNS])
    blocks = numbered.withColumn("block", F.shiftright("msg_offset", BLOCK_BITS)).groupBy("msg_topic", "msg_partition", "block")
    once = blocks.applyInPandasWithState(_first_deliveries, numbered.schema, "seen array<bigint>", "append", GroupStateTimeout.NoTimeout)
    return once.withColumn("msg_ts", F.timestamp_micros("msg_ts"))


def _first_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of a block of offsets that were not seen yet."""
    seen = np.array(state.get[0] if state.exists else [], np.int64)
    for frame in frames:
        offsets = frame["msg_offset"].to_numpy()
        new = ~within(seen, offsets) & ~frame["msg_offset"].duplicated().to_numpy()
        seen = with_offsets(seen, offsets[new])
        yield frame.loc[new, MESSAGE_COLUMNS]
    state.update((seen.tolist(),))


def within(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in the spans, given as one rising list of starts and ends (the end is outside)."""
    return np.searchsorted(seen, offsets, "right") % 2 == 1


def with_offsets(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The spans with further distinct offsets; where one span ends and the next starts, both marks go."""
    marks, times = np.unique(np.concatenate([seen, offsets, offsets + 1]), return_counts=True)
    return marks[times == 1]
