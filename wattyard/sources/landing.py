"""The landing format: newline-delimited JSON, as written by a broker bridge.

    {"seq":7,"station_id":"S1","created_at":"2024-03-04T00:00:01.185095Z","topic":"SMN/EDU","payload":"e30="}

The payload is Base64-encoded to preserve arbitrary bytes, including newlines and invalid UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructType

from wattyard.functions import topics
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.files import Folder
from wattyard.sources.log_files import (
    TASK_BYTES,
    LogFilesDataSource,
    list_file_sizes,
    read_checkpoint_offsets,
)

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WRAPPER_SCHEMA = (
    StructType()
    .add("record", schemas.MESSAGES)
    .add("whole", BooleanType())
    .add("corrupt", StringType())
)
_REQUIRED_FIELDS = ("seq", "station_id", "created_at", "topic")


def serialize_message() -> Column:
    """Serialize a message to the landing format, without a trailing newline."""
    return F.to_json(F.struct(*schemas.MESSAGE_COLUMNS), _WRITE_OPTIONS)


def land_messages(messages: DataFrame, folder: str, files: int | None = None) -> None:
    """Append messages to a landing folder in arrival order. ``files`` optionally sets the number of output files."""
    sinks.append_in_order(
        messages.select(*schemas.MESSAGE_COLUMNS),
        folder,
        files,
        format="json",
        **_WRITE_OPTIONS,
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` (string or binary) into a ``record`` column, which is null for malformed lines."""
    # Wrap each line in an object so that trailing content, such as a second record, fails to parse.
    wrapped = F.concat(
        F.lit('{"record":'),
        F.expr("try_validate_utf8(string(line))"),
        F.lit(',"whole":true}'),
    )
    parsed = lines.select(
        "*", F.inline(F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _READ_OPTIONS)))
    )
    is_valid = F.expr(
        " and ".join(
            [
                "corrupt is null and whole",
                *(f"record.{name} is not null" for name in _REQUIRED_FIELDS),
            ]
        )
    )
    return parsed.select(
        *lines.columns, F.when(is_valid, F.col("record")).alias("record")
    )


def _parse_text_files(text_df: DataFrame) -> DataFrame:
    return _parse_lines(
        text_df.selectExpr("_metadata.file_path as file", "value as line")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each landed ``line`` with its ``file`` and parsed ``record``, which is null on a schema mismatch."""
    return _parse_text_files(spark.read.text(folder))


def follow_lines(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but stream at most ``max_bytes`` of completed files per micro-batch."""
    return _parse_text_files(tables.create_stream_reader(spark, max_bytes).text(folder))


def read_log_lines(
    spark: SparkSession,
    folder: str,
    streaming: bool = True,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read complete lines from append-only logs as ``log_file``, ``byte_offset``, ``line`` and ``record``.

    Each micro-batch contains all lines completed since the previous one. Services that require arrival order can
    consume the stream as long as each station always writes to the same log.
    """
    spark.dataSource.register(LogFilesDataSource)
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(LogFilesDataSource.name())
        .option("taskBytes", task_bytes)
    )
    return _parse_lines(reader.load(Folder(spark, folder).uri()))


class BoundedLogSource:
    """A log source limited to ``max_bytes`` per micro-batch, for the single query that owns ``checkpoint``.

    After an outage, the backlog is processed in batches that fit the cluster and are committed individually.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checkpoint: str, max_bytes: int
    ):
        self._folder = Folder(spark, folder).uri()
        self._checkpoint = Folder(spark, checkpoint).uri()
        spark.dataSource.register(LogFilesDataSource)
        reader = spark.readStream.format(LogFilesDataSource.name()).options(
            maxBytes=max_bytes, checkpoint=self._checkpoint
        )
        #: Streaming DataFrame with the same columns as :func:`read_log_lines`.
        self.lines = _parse_lines(reader.load(self._folder))

    def work_off(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run a streaming query until it has consumed the current backlog.

        With an available-now trigger, Spark stops a Python source after one batch, so the query is restarted in a loop.
        """
        target_offsets = list_file_sizes(self._folder)
        while True:
            start_query(self.lines).awaitTermination()
            offsets = read_checkpoint_offsets(self._folder, self._checkpoint)
            if all(
                offsets.get(name, 0) >= target_offsets.get(name, 0)
                for name in list_file_sizes(self._folder)
            ):
                return


def filter_subscribed_records(
    lines: DataFrame, topic_root: str = topics.ROOT
) -> DataFrame:
    """Return the valid messages under the topic root. Rows from :func:`read_log_lines` keep their file and offset."""
    location_columns = [
        name for name in ("log_file", "byte_offset") if name in lines.columns
    ]
    return (
        lines.filter(F.col("record").isNotNull())
        .select("record.*", *location_columns)
        .filter(topics.is_subscribed(topic_root))
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid messages, with their source location."""
    return lines.filter(F.col("record").isNull()).drop("record")


def read_landed_messages(
    spark: SparkSession,
    folder: str,
    topic_root: str = topics.ROOT,
    streaming: bool = False,
) -> DataFrame:
    """Read landed messages under the topic root, in batch or streaming mode. Payloads are not validated."""
    return filter_subscribed_records(
        (follow_lines if streaming else read_lines)(spark, folder), topic_root
    )
