"""Shuffle large volumes of hashed keys as compressed blocks.

A corpus has about as many shingles as words, so one Spark row per shingle would be several times larger than the text.
Instead, each task pre-aggregates its keys and emits one row per key range: a ``block`` of sorted, delta-encoded keys
and their values. A frequent key reaches its bucket only once per sender, so hot keys do not cause skew.

An all-to-all exchange would make the row count quadratic in the corpus size, so each sender's fan-out is bounded.
When the number of receivers exceeds that bound, intermediate relay stages merge and repartition the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from landlattice.execution import get_shuffle_partitions
from landlattice.kernels.batches import counts_to_offsets, run_starts

MESSAGE_SCHEMA = "sender int, receiver int, rows bigint, block binary"
GROUP_BYTES = 4 << 20
FAN_OUT = 256

Columns = Sequence[np.ndarray]


class KeyRanges(NamedTuple):
    """Range partitioning of the keys in ``[0, space)`` into ``count`` equal-width ranges."""

    count: int
    space: int = 1 << 64

    @property
    def _width(self) -> np.uint64:
        return np.uint64(-(-self.space // max(self.count, 2)))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the range index of each key."""
        return np.minimum(keys // self._width, self.count - 1).astype(np.int32)

    def cuts(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the start offset of each range in ``sorted_keys``, followed by the final end offset."""
        lower_bounds = np.arange(self.count, dtype=np.uint64) * self._width
        return np.append(np.searchsorted(sorted_keys, lower_bounds), len(sorted_keys))


def _pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress delta-encoded keys and their values, byte-shuffling first because the high bytes are nearly constant."""
    columns = (np.diff(keys, prepend=np.uint64(0)), *values)
    byte_planes = b"".join(
        column.view(np.uint8).reshape(len(keys), -1).T.tobytes() for column in columns
    )
    return pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(block: bytes, rows: int, dtypes: Sequence[np.dtype]) -> Columns:
    offsets = counts_to_offsets([dtype.itemsize for dtype in dtypes])
    byte_planes = np.frombuffer(
        pa.decompress(block, rows * offsets[-1], "zstd"), np.uint8
    ).reshape(-1, rows)
    deltas, *values = (
        byte_planes[a:b].T.copy().view(dtype).ravel()
        for dtype, (a, b) in zip(dtypes, pairwise(offsets))
    )
    return np.cumsum(deltas), *values


def write_messages(
    sender: int,
    offsets: np.ndarray,
    columns: Columns,
    receivers: np.ndarray | None = None,
) -> pa.Table:
    """Encode ``columns`` as ``MESSAGE_SCHEMA`` rows, addressing the slice between offsets i and i + 1 to receiver i.

    The first column holds unsigned 64-bit keys, which compress best in ascending order.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    blocks = [
        _pack(*(column[offsets[i] : offsets[i + 1]] for column in columns))
        for i in non_empty
    ]
    return pa.table(
        {
            "sender": np.full(len(non_empty), sender, np.int32),
            "receiver": (
                non_empty.astype(np.int32)
                if receivers is None
                else receivers[non_empty]
            ),
            "rows": np.diff(offsets)[non_empty],
            "block": pa.array(blocks, pa.binary()),
        }
    )


def read_messages(messages: pa.Table, *value_types: type) -> Columns:
    """Decode messages into a key column and value columns, concatenated in message order."""
    dtypes = [np.dtype(column_type) for column_type in (np.uint64, *value_types)]
    offsets = counts_to_offsets(messages["rows"].to_numpy())
    columns = [np.empty(offsets[-1], dtype) for dtype in dtypes]
    for block, (start, end) in zip(messages["block"], pairwise(offsets.tolist())):
        for column, chunk in zip(
            columns, _unpack(block.as_buffer(), end - start, dtypes)
        ):
            column[start:end] = chunk
    return columns


class MessageRouter:
    """Routes key-value rows from ``count`` senders to ``count`` receivers.

    Each hop narrows the range of destination receivers and emits at most ``FAN_OUT`` messages per sender. Relayed rows
    carry their final receiver and original sender as extra columns.
    """

    def __init__(self, count: int, *value_types: type):
        num_hops = next(hops for hops in range(1, 32) if FAN_OUT**hops >= count)
        self._count = count
        self._base = next(
            base for base in range(1, FAN_OUT + 1) if base**num_hops >= count
        )
        self._spans = [self._base**hop for hop in reversed(range(num_hops))]
        self._types = (
            (*value_types, np.int32, np.int32) if self._is_relayed else value_types
        )

    @property
    def _is_relayed(self) -> bool:
        return len(self._spans) > 1

    def write(self, sender: int, receivers: np.ndarray, columns: Columns) -> pa.Table:
        """Encode a sender's rows as messages. Rows for the same receiver must be contiguous."""
        if self._is_relayed:
            return self._addressed(
                sender,
                self._spans[0],
                [*columns, receivers, np.full_like(receivers, sender)],
            )
        starts = np.flatnonzero(run_starts(receivers))
        return write_messages(
            sender, np.append(starts, len(receivers)), columns, receivers[starts]
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Route messages through any relay stages and group them by receiver."""
        for hop, span in enumerate(self._spans[1:], 1):
            num_senders = -(-self._count // self._base**hop)
            relays = messages.selectExpr(
                "*", f"int(receiver * {num_senders} + sender div {self._base}) AS relay"
            )
            messages = _apply_per_group(
                _dealt(relays, "relay", self._count),
                partial(self._relay, span),
                MESSAGE_SCHEMA,
            )
        return _dealt(messages, "receiver", self._count)

    def read(self, messages: pa.Table) -> tuple[Columns, np.ndarray]:
        """Decode a receiver's messages into key and value columns, plus the sender of each row."""
        columns = read_messages(messages, *self._types)
        if self._is_relayed:
            return columns[:-2], columns[-1]
        return columns, np.repeat(
            messages["sender"].to_numpy(), messages["rows"].to_numpy()
        )

    def _relay(self, span: int, messages: pa.Table) -> pa.Table:
        return self._addressed(
            messages["sender"][0].as_py() // self._base,
            span,
            read_messages(messages, *self._types),
        )

    @staticmethod
    def _addressed(sender: int, span: int, columns: Columns) -> pa.Table:
        order = np.lexsort((columns[0], columns[-2]))
        addresses = columns[-2][order] // span
        starts = np.flatnonzero(run_starts(addresses))
        sorted_columns = [column[order] for column in columns]
        return write_messages(
            sender, np.append(starts, len(order)), sorted_columns, addresses[starts]
        )


def get_receiver(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and each input key's index into them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_run_start = run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], inverse


def _dealt(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Group by the id column ``number``, with values below ``count``, distributing groups evenly across partitions.

    Hash partitioning so few keys would cause skew, and adaptive execution would size partitions by compressed bytes.
    """
    return rows.repartitionById(
        max(get_shuffle_partitions(rows.sparkSession), count // 4), rows[number]
    ).groupBy(number)


def _apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return groups.applyInArrow(lambda rows: func(rows), schema)


class KeyLookup(NamedTuple):
    """Request and response callbacks for a distributed key lookup.

    ``ask`` builds a group's requests: a sorted key column and columns of ``question_types``. ``answer`` handles the
    requests from all groups for one key range. It returns a mask of the requests to respond to, followed by a 64-bit
    key column and columns of ``answer_types``, each with one entry per request.
    """

    ask: Callable[..., Columns]
    question_types: Sequence[type]
    answer: Callable[..., Columns]
    answer_types: Sequence[type]
    key_space: int = 1 << 64


class LookupResponses(NamedTuple):
    post: MessageRouter
    inboxes: GroupedData


class TextGroups:
    """Rows with ``ticket`` and ``text`` columns, partitioned into bounded-size groups that exchange messages.

    Each group requests and receives results only for its own keys, so nothing that grows with the corpus is
    broadcast. All passes in a query reuse the same shuffle of the texts.
    """

    def __init__(
        self, rows: DataFrame, text_bytes: int, group_bytes: int = GROUP_BYTES
    ):
        self.count = max(
            math.ceil(text_bytes / group_bytes),
            get_shuffle_partitions(rows.sparkSession),
        )
        with_group_id = rows.selectExpr(
            "*", f"int(pmod(ticket, {self.count})) AS group"
        )
        self._groups = _dealt(with_group_id, "group", self.count)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: LookupResponses | None = None,
    ) -> DataFrame:
        """Call ``func`` with each group's rows in deterministic order, followed by any response columns."""
        if responses is None:
            return self._groups.applyInArrow(
                lambda rows: func(rows.sort_by("ticket")), schema
            )
        router = responses.post
        cogrouped = self._groups.cogroup(responses.inboxes)
        return cogrouped.applyInArrow(
            lambda rows, messages: func(
                rows.sort_by("ticket"), *router.read(messages)[0]
            ),
            schema,
        )

    def consult(
        self, lookup: KeyLookup, prior_responses: LookupResponses | None = None
    ) -> LookupResponses:
        """Run a lookup: route each group's requests by key range, then route the responses back."""
        ranges = KeyRanges(self.count, lookup.key_space)
        build_requests = lookup.ask
        handle_requests = lookup.answer
        request_router = MessageRouter(self.count, *lookup.question_types)
        response_router = MessageRouter(self.count, *lookup.answer_types)

        def send_requests(rows: pa.Table, *prior_columns: np.ndarray) -> pa.Table:
            requests = build_requests(rows, *prior_columns)
            return request_router.write(
                rows["group"][0].as_py(), ranges.numbers(requests[0]), requests
            )

        def send_responses(messages: pa.Table) -> pa.Table:
            requests, senders = request_router.read(messages)
            has_response, *columns = handle_requests(*requests)
            return response_router.write(
                get_receiver(messages),
                senders[has_response],
                [column[has_response] for column in columns],
            )

        responses = _apply_per_group(
            request_router.deliver(
                self.apply(send_requests, MESSAGE_SCHEMA, prior_responses)
            ),
            send_responses,
            MESSAGE_SCHEMA,
        )
        return LookupResponses(response_router, response_router.deliver(responses))

    def repeated_cells(
        self,
        get_cell_ids: Callable[[pa.Table], np.ndarray],
        cells: int,
        ceiling: int = 2**32 - 1,
    ) -> LookupResponses:
        """Count hits in an array of ``cells`` counters and return each group's cells with a global count above one.

        ``get_cell_ids`` returns the cell of each hit in a group. Partial counts are shuffled in sparse form and summed
        per key range. Responses hold cell ids and their totals. Counters saturate at ``ceiling`` and use the smallest
        dtype that can hold it.
        """
        counter_type = np.min_scalar_type(ceiling).type

        def count_hits(rows: pa.Table) -> Columns:
            cell_ids, counts = np.unique(get_cell_ids(rows), return_counts=True)
            return cell_ids, np.minimum(counts, ceiling).astype(counter_type)

        def merge_counts(cell_ids: np.ndarray, counts: np.ndarray) -> Columns:
            _, inverse = distinct_keys(cell_ids)
            totals = np.minimum(np.bincount(inverse, counts), ceiling).astype(
                counter_type
            )[inverse]
            return totals > 1, cell_ids, totals

        return self.consult(
            KeyLookup(count_hits, [counter_type], merge_counts, [counter_type], cells)
        )
