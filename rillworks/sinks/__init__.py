"""Output sinks for streaming jobs."""

from rillworks.sinks.base import Sink
from rillworks.sinks.catalog import Catalog
from rillworks.sinks.console import ConsoleSink
from rillworks.sinks.daily_archive import DailyArchive
from rillworks.sinks.files import BatchFolderSink, FileSink
from rillworks.sinks.summaries import RollupSink, SummarySink
from rillworks.sinks.table import TableSink
from rillworks.sinks.time_folders import TimeFolderSink
from rillworks.sinks.topics import KafkaSink, MessageFolderSink, TopicSink

__all__ = [
    "BatchFolderSink",
    "Catalog",
    "ConsoleSink",
    "DailyArchive",
    "FileSink",
    "KafkaSink",
    "MessageFolderSink",
    "RollupSink",
    "Sink",
    "SummarySink",
    "TableSink",
    "TimeFolderSink",
    "TopicSink",
]
