"""Jobs that archive, monitor and route topics. Each takes a stream of records with the archive's column names."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from rillworks.arguments import require_integer
from rillworks.functions.times import utc_day
from rillworks.operators.delivery import (
    OBSERVATION_AGGREGATOR,
    extract_event_observations,
)
from rillworks.operators.groups import deduplicate_by_digest, deduplicate_stream
from rillworks.operators.messages import RECORD_KEYS, message_digest, with_text
from rillworks.operators.routing import predict_topics
from rillworks.operators.sessions import Sessionizer, sender_activity
from rillworks.operators.traffic import SECOND_TOTALS, traffic_by_second
from rillworks.sinks import FileSink, RollupSink, Sink
from rillworks.streaming.job import StreamJob


def fan_out(
    records_df: DataFrame,
    path: str,
    *,
    checkpoint: str,
    files_per_folder: int | None = None,
) -> StreamJob:
    """Append every record to a Parquet table partitioned by ``topic`` and UTC ``msg_day``.

    Rows are not shuffled by default, so a hot topic is still written by many tasks. When history is replayed out of
    order, every task would write to every partition directory; set ``files_per_folder`` to cap the number of files
    that each batch writes per directory.
    """
    output_df = records_df.withColumn("msg_day", utc_day("msg_ts"))
    if files_per_folder is not None:
        require_integer("files_per_folder", files_per_folder, minimum=1)
        output_df = output_df.repartition(
            "topic", "msg_day", pmod(xxhash64(*RECORD_KEYS), files_per_folder)
        )
    return StreamJob(
        output_df,
        FileSink(path, "parquet", partition_by=["topic", "msg_day"]),
        checkpoint,
    )


def deduplicate_messages(
    records_df: DataFrame, sink: Sink, *, checkpoint: str
) -> StreamJob:
    """Drop duplicate messages, whether redelivered or resent at another offset, with no limit on lateness."""
    messages_df = records_df.select("topic", "msg_key", "msg_value", "msg_ts")
    return StreamJob(
        deduplicate_by_digest(messages_df, message_digest()), sink, checkpoint
    )


def track_throughput(records_df: DataFrame, path: str, *, checkpoint: str) -> StreamJob:
    """Maintain the per-second aggregates used by :func:`~rillworks.operators.traffic.throughput_by_minute`."""
    return StreamJob(
        traffic_by_second(records_df), RollupSink(path, SECOND_TOTALS), checkpoint
    )


def track_senders(
    records_df: DataFrame, sessionizer: Sessionizer, path: str, *, checkpoint: str
) -> StreamJob:
    """Maintain the aggregates that ``sessionizer.join_slots`` merges into sessions. Redelivered records count once."""
    slots_df = sessionizer.as_slots(
        deduplicate_stream(sender_activity(records_df)), "msg_ts"
    )
    return StreamJob(
        slots_df, RollupSink(path, sessionizer.total_slots), checkpoint, "update"
    )


def track_events(
    lines_df: DataFrame, records_df: DataFrame, path: str, *, checkpoint: str
) -> StreamJob:
    """Maintain the event observations matched by :func:`~rillworks.operators.delivery.reconcile_events`.

    Unlike a stream-stream join, aggregation needs no bound on the time between an event's observations.
    """
    return StreamJob(
        extract_event_observations(lines_df, records_df),
        RollupSink(path, OBSERVATION_AGGREGATOR),
        checkpoint,
    )


def route_messages(
    records_df: DataFrame, model_path: str | None, sink: Sink, *, checkpoint: str
) -> StreamJob:
    """Emit each record with a non-null payload once, with the topic ``predicted`` by the saved model, if any."""
    model = PipelineModel.load(model_path) if model_path else None
    predictions_df = predict_topics(
        with_text(records_df.filter(col("msg_value").isNotNull())), model
    )
    return StreamJob(
        deduplicate_stream(predictions_df.select(*RECORD_KEYS, "predicted")),
        sink,
        checkpoint,
        "update",
    )
