"""Message logs of a relay: files of texts that may hold line breaks, read at once or as a stream.

A log is kept for each relay topic.  A record is the length of the text in
UTF-8 bytes as decimal digits, a line feed, the text, and a line feed.  A folder
of logs holds files below folders named ``relay_topic=TOPIC``; the files of a
topic, in the order of their paths, make up its log.  Files are cut between
records, and only the last file of a log may still grow.

    register(spark)
    spark.read.format("message_logs").load("/data/logs")
    spark.readStream.format("message_logs").load("/data/logs")
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "message_logs"
FOLDER = "relay_topic="
#: Name that Spark gives to the folder of an empty topic.
EMPTY_TOPIC = "__HIVE_DEFAULT_PARTITION__"
SCHEMA = pa.schema([("relay_topic", pa.string()), ("position", pa.int64()), ("value", pa.string())])
#: Bytes of text that a task hands to Spark at a time; a longer text goes alone.
BATCH_BYTES = 8 << 20


@dataclass
class Stretch(InputPartition):
    """The records of a file that end after byte ``after`` and not beyond byte ``until``."""

    relay_topic: str
    path: str
    before: int  # bytes of the log in earlier files
    after: int
    until: int


def records(file, after: int, until: int) -> Iterator[tuple[int, bytes]]:
    """Position and text of each whole record that ends after ``after`` and not beyond ``until``.

    Records don't show where they begin, so those before ``after`` are skipped
    one by one from the start of the file.
    """
    start = 0
    while start < until:
        header = file.readline(until - start)
        if not header.endswith(b"\n"):
            return
        if not header[:-1].isdigit():
            raise ValueError(f"no record begins at byte {start}")
        end = start + len(header) + int(header) + 1
        if end > until:
            return
        if end <= after:
            file.seek(end)
        else:
            text = file.read(int(header) + 1)
            if text[-1:] != b"\n":
                raise ValueError(f"the record at byte {start} does not end with its text")
            yield start, text[:-1]
        start = end


class _Logs:
    """Lists the files of all logs and reads stretches of them."""

    def __init__(self, root: str):
        self.root = root

    def _files(self) -> dict[str, list[tuple[str, int]]]:
        """Path and size of the files of each log, in order."""
        system, root = fs.FileSystem.from_uri(self.root)
        found: dict[str, list[tuple[str, int]]] = {}
        for info in system.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)):
            names = info.path[len(root):].strip("/").split("/")
            topics = [name.removeprefix(FOLDER) for name in names[:-1] if name.startswith(FOLDER)]
            if info.is_file and topics and not any(name.startswith(("_", ".")) for name in names):
                topic = "" if topics[0] == EMPTY_TOPIC else unquote(topics[0])
                found.setdefault(topic, []).append((info.path, info.size))
        return {topic: sorted(files) for topic, files in found.items()}

    def sizes(self) -> dict[str, int]:
        """Bytes written to each log so far, an unfinished record included."""
        return {topic: sum(size for _, size in files) for topic, files in self._files().items()}

    def stretches(self, start: dict[str, int], end: dict[str, int]) -> list[Stretch]:
        """What lies between two sizes of the logs, file by file."""
        found = []
        for topic, files in self._files().items():
            before, first, last = 0, start.get(topic, 0), end.get(topic, 0)
            for path, size in files:
                if before < last and before + size > first:
                    found.append(Stretch(topic, path, before, max(first - before, 0), min(last - before, size)))
                before += size
        return found

    def read(self, stretch: Stretch) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.root)
        with io.BufferedReader(system.open_input_file(stretch.path), 1 << 20) as file:
            positions, texts, held = [], [], 0
            for position, text in records(file, stretch.after, stretch.until):
                positions.append(stretch.before + position)
                texts.append(text.decode(errors="replace"))
                held += len(text)
                if held >= BATCH_BYTES:
                    yield self._batch(stretch.relay_topic, positions, texts)
                    positions, texts, held = [], [], 0
            if texts:
                yield self._batch(stretch.relay_topic, positions, texts)

    @staticmethod
    def _batch(topic: str, positions: list[int], texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([topic] * len(texts), pa.string()), pa.array(positions, pa.int64()), pa.array(texts, pa.string())],
            schema=SCHEMA)


class _BatchReader(_Logs, DataSourceReader):
    def partitions(self) -> list[Stretch]:
        return self.stretches({}, self.sizes())


class _StreamReader(_Logs, DataSourceStreamReader):
    """Offsets are sizes of the logs.

    A record belongs to the micro-batch in which its last byte was there, so an
    unfinished one waits, and a repeated micro-batch reads the same records.
    """

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return self.sizes()

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Stretch]:
        return self.stretches(start, end)


class MessageLogs(DataSource):
    """Spark data source of message logs: ``relay_topic``, ``position`` in the log in bytes, and ``value``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "relay_topic STRING, position BIGINT, value STRING"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``message_logs`` known to a session."""
    spark.dataSource.register(MessageLogs)


def write_logs(messages: DataFrame, path: str) -> None:
    """Write messages to logs by ``relay_topic``, in the order of ``msg_id``, in the new folder ``path``.

    To continue logs, write to another folder beside the earlier ones, with a
    name that comes after theirs, and read their common parent.  A busy topic
    is written by several tasks, each with a stretch of its messages.
    """
    record = F.concat(F.octet_length("value").cast("string"), F.lit("\n"), F.col("value"))
    rows = messages.select(F.coalesce("relay_topic", F.lit("")).alias("relay_topic"), "msg_id", record.alias("record"))
    ordered = rows.repartitionByRange("relay_topic", "msg_id").sortWithinPartitions("relay_topic", "msg_id")
    ordered.select("relay_topic", "record").write.partitionBy("relay_topic").text(path)
