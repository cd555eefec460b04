"""Publish messages from the executors with at-most-once delivery, in event order per unit.

Messages are hashed by unit into shards (the ``lane`` column), and one task sends each shard's blocks sequentially.
Spark retries a task when its executor is lost, and a publish cannot be rolled back. Each task therefore claims a block
in a shared ledger before sending it, and claimed blocks are never resent. If the sender dies, the block is reported
as unconfirmed.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, row_number
from pyspark.sql.pandas.types import to_arrow_schema

from gridflow.execution import register_module_by_value
from gridflow.schemas import UNIT_KEY
from gridflow.sources.locations import Location

register_module_by_value(__name__)

# Sends one payload and raises on failure. May return a callable that waits for the result and also raises on failure.
Send = Callable[[bytes], Callable[[], object] | None]
# Connection factory for one topic. Called on the executors, once per block.
Topic = Callable[[], AbstractContextManager[Send]]

SENT = "sent"
FAILED = "failed"
UNCONFIRMED = "unconfirmed"

# A ledger is only valid for the shard count and block size it was created with.
LANES = 32
MESSAGES_PER_LANE = 50_000
MESSAGES_PER_BLOCK = 20_000
MESSAGES_IN_FLIGHT = 256
MQTT_PORT = 1883


class SendRejectedError(Exception):
    """Raised when the broker rejects a message. Its response is stored verbatim as the receipt's ``error``."""


def mqtt_topic(
    host: str, name: str, port: int = MQTT_PORT, timeout_seconds: float = 10
) -> Topic:
    """Return a connection factory that publishes to an MQTT topic at QoS 0. Executors need ``paho-mqtt``."""

    @contextmanager
    def connect() -> Iterator[Send]:
        try:
            from paho.mqtt import client as mqtt
        except ImportError as error:
            raise ImportError(
                "Publishing to an MQTT broker needs the paho-mqtt package."
            ) from error

        client = mqtt.Client(mqtt.CallbackAPIVersion.VERSION2)

        def send(payload: bytes) -> Callable[[], None]:
            message_info = client.publish(name, payload, qos=0)

            def wait() -> None:
                message_info.wait_for_publish(timeout_seconds)
                if not message_info.is_published():
                    raise TimeoutError("The message did not leave the client.")

            return wait

        with ExitStack() as stack:
            client.connect(host, port)
            client.loop_start()
            stack.callback(client.loop_stop)
            stack.callback(client.disconnect)
            yield send

    return connect


def dry_run_topic(max_name_bytes: int = 255) -> Topic:
    """Return an offline topic that discards payloads and rejects facility names longer than ``max_name_bytes``."""

    def send(payload: bytes) -> None:
        if (
            len(payload) > max_name_bytes
            and len(json.loads(payload)["facility_name"].encode()) > max_name_bytes
        ):
            raise SendRejectedError("too_large")

    return lambda: nullcontext(send)


def get_shard_count(ledger: Location, message_count: int) -> int:
    """Return a shard count that lets each shard be sorted in memory. An existing ledger keeps its original count."""
    num_shards = max(LANES, message_count // MESSAGES_PER_LANE)
    ledger.create_once(lambda staging: (staging / "_lanes").write_text(str(num_shards)))
    shard_count_file = ledger / "_lanes"
    return int(shard_count_file.read_text()) if shard_count_file.exists() else LANES


def send_at_most_once(
    messages: DataFrame,
    order_by: Sequence[str],
    topic: Topic,
    ledger: Location,
    num_shards: int = LANES,
    block_size: int = MESSAGES_PER_BLOCK,
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Send each message and return its row with ``payload`` replaced by ``outcome`` and ``error``.

    ``order_by`` must define a total order over distinct messages. A ledger is only valid for one set of messages.
    ``columns`` (default: all) are selected after the shuffle, so a ``payload`` computed there is not shuffled.
    """
    columns = columns or messages.columns
    ledger_uri = ledger.uri()
    receipt_schema = messages.select(*columns).drop("payload").schema
    arrow_schema = to_arrow_schema(receipt_schema)

    def send_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        block_uri = f"{ledger_uri}/{block['lane'][0]}-{block['block'][0]}"
        errors = _send_if_unclaimed(block_uri, topic, block["payload"].to_pylist())
        if errors is None:
            outcomes, errors = [UNCONFIRMED] * len(block), [None] * len(block)
        else:
            outcomes = [SENT if error is None else FAILED for error in errors]
        receipts = (
            block.select(arrow_schema.names)
            .cast(arrow_schema)
            .append_column("outcome", pa.array(outcomes))
        )
        return receipts.append_column("error", pa.array(errors, pa.string()))

    blocks = (
        messages.withColumn("lane", pmod(F.hash(*UNIT_KEY), num_shards))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lane").orderBy(*order_by)) - 1,
        )
        .withColumn("block", floor(col("place") / block_size))
        .select(*columns, "lane", "place", "block")
        .withColumn("payload", col("payload").cast("binary"))
    )
    # The window already put each shard in a single partition, so its blocks are processed in order.
    return blocks.groupBy("lane", "block").applyInArrow(
        send_block, f"{receipt_schema.toDDL()}, outcome string, error string"
    )


def _send_if_unclaimed(
    block_uri: str, topic: Topic, payloads: list[bytes]
) -> list[str | None] | None:
    """Send a block if unclaimed. Return per-message errors from this or an earlier attempt, or None if unconfirmed."""
    filesystem, path = fs.FileSystem.from_uri(block_uri)
    if filesystem.get_file_info(f"{path}/errors.json").is_file:
        with filesystem.open_input_stream(f"{path}/errors.json") as stream:
            return json.loads(stream.read())
    errors = _claim_and_send(lambda: _try_claim(filesystem, path), topic, payloads)
    if errors is not None:
        with filesystem.open_output_stream(f"{path}/_errors.json") as stream:
            stream.write(json.dumps(errors).encode())
        filesystem.move(f"{path}/_errors.json", f"{path}/errors.json")
    return errors


def _try_claim(filesystem: fs.FileSystem, path: str) -> bool:
    """Try to claim a block by renaming this attempt's marker directory to ``claim``. Only one attempt can succeed."""
    attempt_id = uuid.uuid4().hex
    filesystem.create_dir(f"{path}/{attempt_id}")
    filesystem.open_output_stream(f"{path}/{attempt_id}/{attempt_id}").close()
    try:
        filesystem.move(f"{path}/{attempt_id}", f"{path}/claim")
    except OSError:
        if filesystem.get_file_info(f"{path}/claim").type == fs.FileType.NotFound:
            raise
    return filesystem.get_file_info(f"{path}/claim/{attempt_id}").is_file


def _claim_and_send(
    try_claim: Callable[[], bool], topic: Topic, payloads: list[bytes]
) -> list[str | None] | None:
    # Connect first, so that a misconfigured client fails the job without claiming the block.
    with ExitStack() as stack:
        try:
            send = stack.enter_context(topic())
        except OSError as connection_error:
            return [repr(connection_error)] * len(payloads) if try_claim() else None
        return _send_all(send, payloads) if try_claim() else None


def _send_all(send: Send, payloads: list[bytes]) -> list[str | None]:
    """Send payloads in order, waiting on the oldest whenever more than ``MESSAGES_IN_FLIGHT`` are pending."""
    errors: list[str | None] = [None] * len(payloads)
    in_flight = deque()

    def try_call(index: int, func: Callable, *args):
        try:
            return func(*args)
        except Exception as error:
            errors[index] = (
                str(error) if isinstance(error, SendRejectedError) else repr(error)
            )
            return None

    for index, payload in enumerate(payloads):
        if callable(wait := try_call(index, send, payload)):
            in_flight.append((index, wait))
        if len(in_flight) > MESSAGES_IN_FLIGHT:
            try_call(*in_flight.popleft())
    for pending in in_flight:
        try_call(*pending)
    return errors
