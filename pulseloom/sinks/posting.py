"""Post messages to an external service through a caller-supplied sender."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.schemas import ACCEPTED_STATUS_CODE
from pulseloom.sinks.tables import Output
from pulseloom.task_files import open_whole

# Sends one request body and returns the response status code, or None on timeout.
Send = Callable[[str], int | None]

# Opens a connection. It is called once per task, so a session and its credentials are reused.
Sender = Callable[[], AbstractContextManager[Send]]


def post_messages(messages: DataFrame, sender: Sender) -> DataFrame:
    """Send each row's ``body`` and return the rows that did not get a 204 response.

    Returned rows include ``status_code`` and, if the sender raised, ``error``. Nothing is sent until the
    result is evaluated, so write it only once. Rejected requests are not retried, but Spark reruns lost
    tasks, so the receiver may see duplicates.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with sender() as send:
            for batch in batches:
                responses = [
                    _try_send(send, body) for body in batch["body"].to_pylist()
                ]
                status_codes = pa.array([code for code, _ in responses], pa.int32())
                errors = pa.array([error for _, error in responses], pa.string())
                result_batch = batch.append_column(
                    "status_code", status_codes
                ).append_column("error", errors)
                yield result_batch.filter(
                    pa.array(
                        [code != ACCEPTED_STATUS_CODE for code, _ in responses],
                        pa.bool_(),
                    )
                )

    input_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in messages.dtypes
    )
    return messages.mapInArrow(
        send_partition, f"{input_schema}, status_code int, error string"
    )


def send_through_outbox(
    messages: DataFrame, output: Output, sender: Sender | None
) -> DataFrame:
    """Write one JSON message per row to ``outbox``, and return the outbox.

    If a sender is given, the stored messages are then posted, and failures are written to ``refused``.
    """
    outbox = output.write_messages("outbox", messages)
    if sender is not None:
        bodies = messages.sparkSession.read.text(output.place("outbox")).toDF("body")
        output.write_table("refused", post_messages(bodies, sender))
    return outbox


def make_folder_sender(spark: SparkSession, folder: str) -> Sender:
    """Return a dry-run sender that accepts every body and writes it as a line in a file."""
    root = storage.qualify(spark, folder)

    @contextmanager
    def connect() -> Iterator[Send]:
        with open_whole(root, f"posts-{uuid.uuid4().hex}.json") as stream:

            def send(body: str) -> int:
                stream.write(f"{body}\n".encode())
                return ACCEPTED_STATUS_CODE

            yield send

    return connect


def _try_send(send: Send, body: str) -> tuple[int | None, str | None]:
    try:
        return send(body), None
    except Exception as error:
        return None, repr(error)
