"""Unwrap the JSON envelope that each topic-to-topic copy adds to a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    struct,
    unbase64,
    when,
)

from rillworks.functions.binding import evaluate_once, let
from rillworks.functions.json_values import is_absent, parse_json_object, json_string
from rillworks.functions.text import try_decode_utf8
from rillworks.operators.messages import RECORD_KEYS


def unwrap_records(records: DataFrame) -> DataFrame:
    """Return deduplicated records with their original ``payload``, number of ``hops`` and ``origin_topic``.

    An envelope is a JSON object whose ``topic`` is a string and whose ``value`` is absent, null or padded base64.
    All nested envelopes are removed in a single pass: base64 grows a payload by a third, so the payload length
    bounds the nesting depth.
    """
    value = col("msg_value")
    max_hops = ceil(log(4 / 3, greatest(octet_length(value), lit(2))))
    initial_state = _unwrap_state(value, lit(0), lit(None).cast("string"))

    def unwrap_next(state: Column, hop: Column) -> Column:
        # Once no envelope is found, the hop count stops advancing and the remaining iterations short-circuit.
        return coalesce(when(state["hops"] == hop - 1, _unwrap_envelope(state)), state)

    unwrapped = aggregate(sequence(lit(1), max_hops), initial_state, unwrap_next)
    return (
        records.select(*RECORD_KEYS, evaluate_once(unwrapped).alias("last"))
        .select(*RECORD_KEYS, "last.*")
        .distinct()
    )


def _unwrap_state(payload: Column, hops: Column, topic: Column) -> Column:
    return struct(
        hops.alias("hops"), topic.alias("origin_topic"), payload.alias("payload")
    )


def _unwrap_envelope(state: Column) -> Column:
    """Remove one envelope and return the next state, or null if the payload is not an envelope."""

    def decode_envelope(fields: Column) -> Column:
        topic = json_string(fields["topic"])
        encoded = json_string(fields["value"])
        is_envelope = topic.isNotNull() & (
            is_absent(fields["value"]) | let(encoded, _is_padded_base64)
        )
        return when(
            is_envelope, _unwrap_state(unbase64(encoded), state["hops"] + 1, topic)
        )

    return let(
        parse_json_object(try_decode_utf8(state["payload"]), ["topic", "value"]),
        decode_envelope,
    )


def _is_padded_base64(text: Column) -> Column:
    return (octet_length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
