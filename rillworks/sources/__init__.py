"""Streaming sources: live systems, and recorded data that simulates them."""

from rillworks.sources.base import Source
from rillworks.sources.files import FileSource, MessageFolderSource
from rillworks.sources.kafka import KafkaSource
from rillworks.sources.rate import BurstSource, RateSource
from rillworks.sources.recorded import RecordedRate, RecordedTable, RecordedTopics

__all__ = [
    "BurstSource",
    "FileSource",
    "KafkaSource",
    "MessageFolderSource",
    "RateSource",
    "RecordedRate",
    "RecordedTable",
    "RecordedTopics",
    "Source",
]
