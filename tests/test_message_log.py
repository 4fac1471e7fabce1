"""Message logs give every text with its place, at once and as a stream that resumes."""

import io
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from telemetron.sources import message_log


def record(text: str) -> bytes:
    data = text.encode()
    return b"%d\n%s\n" % (len(data), data)


def expected(messages) -> list[tuple]:
    """Place of each message, counted message by message."""
    sizes, found = {}, []
    for topic, _, value in sorted(messages):
        found.append((topic, sizes.get(topic, 0), value))
        sizes[topic] = sizes.get(topic, 0) + len(record(value))
    return found


def test_records_end_where_their_length_says():
    texts = ["", "one\ntwo\n", "3\nabc", "ü" * 5]
    data = b"".join(map(record, texts))
    found = list(message_log.records(io.BytesIO(data), 0, len(data)))
    assert [t.decode() for _, t in found] == texts
    for cut in range(len(data) + 1):  # wherever a reader stops, the next one gets exactly the rest
        before = list(message_log.records(io.BytesIO(data[:cut]), 0, cut))
        assert before + list(message_log.records(io.BytesIO(data), cut, len(data))) == found
    with pytest.raises(ValueError):
        list(message_log.records(io.BytesIO(b"x\nabc\n"), 0, 6))


def test_logs_written_by_several_tasks_keep_their_order(spark, scratch):
    # Invented texts with line breaks; one topic has most of them.
    texts = [("hall/a=1" if i % 5 else "", i, ["", "a\nb", " é\n", "x" * i][i % 4]) for i in range(2000)]
    made = spark.createDataFrame(texts, "relay_topic STRING, msg_id LONG, value STRING").orderBy(F.rand(1))
    message_log.register(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        message_log.write_logs(made.where("msg_id < 1200"), f"{scratch}/logs/1")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    message_log.write_logs(made.where("msg_id >= 1200"), f"{scratch}/logs/2")
    logs = spark.read.format("message_logs").load(f"{scratch}/logs")
    assert logs.rdd.getNumPartitions() > 4
    assert_same_rows(rows(logs), expected(texts))


def test_stream_waits_for_an_unfinished_record_and_resumes(spark, scratch):
    log = Path(scratch.removeprefix("file:")) / "logs" / "relay_topic=a"
    log.mkdir(parents=True)
    message_log.register(spark)

    def run():
        stream = spark.readStream.format("message_logs").load(f"{scratch}/logs")
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").trigger(
            availableNow=True).start(f"{scratch}/table").awaitTermination()
        return sorted(rows(spark.read.schema("relay_topic STRING, position LONG, value STRING").parquet(f"{scratch}/table")))

    data = b"".join(map(record, ["first\n", "second", "third"]))
    cut = len(data) - 4
    (log / "0").write_bytes(data[:cut])
    assert run() == [("a", 0, "first\n"), ("a", 9, "second")]
    with open(log / "0", "ab") as file:
        file.write(data[cut:])
    (log / "1").write_bytes(record("second"))
    os.makedirs(log.parent / "relay_topic=b")
    (log.parent / "relay_topic=b" / "0").write_bytes(record("other"))
    assert run() == [("a", 0, "first\n"), ("a", 9, "second"), ("a", 18, "third"), ("a", 26, "second"), ("b", 0, "other")]
    assert len(run()) == 5
