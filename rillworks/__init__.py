"""Stream copying, running word counts and load generation on Spark Structured Streaming."""

from rillworks.connectors import sink, source
from rillworks.streaming.core import copy, word_count
from rillworks.streaming.generators import generate_files, generate_messages
from rillworks.streaming.job import StreamJob

__all__ = [
    "StreamJob",
    "copy",
    "generate_files",
    "generate_messages",
    "sink",
    "source",
    "word_count",
]
