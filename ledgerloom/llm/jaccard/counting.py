"""Aggregate hash counts across chunks, and return to each chunk the global totals for its own hashes.

Hashes are partitioned into as many buckets as there are chunks and shuffled packed, many per row, so even the most
frequent hash costs one entry per sender. An all-to-all exchange would make the row count quadratic in corpus size,
so counts go through a butterfly network with one level per base-``fan_out`` digit of the node id. At each level, a
node sends only to nodes that share all its other digits, which sum their input. Totals above 1 return the same way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from ledgerloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    find_run_offsets,
    segment_sums,
)

MAX_COUNT = 0xFFFFFFFF
# With 8 MB chunks, one level handles 8 GB of text, two handle 8 TB and three 8 PB.
MAX_FAN_OUT = 1_024

_MESSAGE_SCHEMA = "sender int, receiver int, counters binary, counts binary"


@dataclass(frozen=True)
class Network:
    """A butterfly network with ``fan_out ** levels`` nodes per level, spread evenly over ``tasks`` partitions."""

    fan_out: int
    levels: int
    tasks: int

    @classmethod
    def of_at_least(cls, min_nodes: int, num_tasks: int) -> "Network":
        """Return the smallest network with at least ``min_nodes`` nodes, using as few levels as possible."""
        levels = next(levels for levels in count(1) if MAX_FAN_OUT**levels >= min_nodes)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= min_nodes),
            levels,
            num_tasks,
        )

    @property
    def nodes(self) -> int:
        """The number of chunks, which is also the number of buckets."""
        return self.fan_out**self.levels

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter ids: the bucket in the upper 32 bits, and the id within that bucket in the lower 32."""
        return (
            (hashes >> 32) * np.uint64(self.nodes)
        ) >> 32 << 32 | hashes & 0xFFFFFFFF

    def grouped(self, df: DataFrame, node_col: str) -> GroupedData:
        """Group by node, partitioning directly by id because hash partitioning on so few keys would cause skew."""
        return df.repartitionById(self.tasks, node_col).groupBy(node_col)

    def exchange(
        self,
        senders: GroupedData,
        build_messages: Callable[[pa.Table], pa.Table],
        level: int = 0,
    ) -> GroupedData:
        """Route the ``messages`` that ``build_messages`` makes for each sender; return the responses grouped by sender."""
        receivers = self.grouped(
            senders.applyInArrow(build_messages, _MESSAGE_SCHEMA), "receiver"
        )
        if level == self.levels - 1:
            responses = receivers.applyInArrow(
                lambda inbox: self._settle(level, inbox), _MESSAGE_SCHEMA
            )
        else:
            next_responses = self.exchange(
                receivers, lambda inbox: self._pass_on(level, inbox), level + 1
            )
            responses = receivers.cogroup(next_responses).applyInArrow(
                lambda inbox, response: self._pass_back(level, inbox, response),
                _MESSAGE_SCHEMA,
            )
        return self.grouped(responses, "sender")

    def messages(
        self, level: int, sender: int, counter_ids: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build a node's outgoing messages. ``counter_ids`` must be distinct and sorted ascending."""
        stride = self.fan_out ** (self.levels - 1 - level)
        digits = (counter_ids >> 32).astype(np.int32) // stride % self.fan_out
        offsets = find_run_offsets(digits)
        receivers = (
            sender + (digits[offsets[:-1]] - sender // stride % self.fan_out) * stride
        )
        return self._packed(
            level,
            np.full(len(receivers), sender, np.int32),
            receivers,
            counter_ids,
            counts,
            offsets,
        )

    def unpacked(
        self, level: int, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a level's messages or responses into counter ids, counts and per-message offsets."""
        counter_ids, _ = flatten_bytes(messages["counters"].combine_chunks())
        counts, byte_offsets = flatten_bytes(messages["counts"].combine_chunks())
        if level == self.levels - 1:
            buckets = np.repeat(
                messages["receiver"].to_numpy().astype(np.uint64),
                np.diff(byte_offsets // 4),
            )
            counter_ids = buckets << 32 | counter_ids.view("<u4")
        return counter_ids.view("<u8"), counts.view("<u4"), byte_offsets // 4

    def _packed(
        self,
        level: int,
        senders: np.ndarray,
        receivers: np.ndarray,
        *payload: np.ndarray,
    ) -> pa.Table:
        """Pack counts into message rows. At the last level the receiver is the bucket, so counter ids omit it."""
        counter_ids, counts, offsets = payload
        packed = counter_ids.astype(
            "<u4" if level == self.levels - 1 else "<u8"
        ), counts.clip(max=MAX_COUNT).astype("<u4")
        columns = (
            senders,
            receivers,
            *(to_binary_array(values, offsets) for values in packed),
        )
        return pa.table(list(columns), ["sender", "receiver", "counters", "counts"])

    def _pass_on(self, level: int, inbox: pa.Table) -> pa.Table:
        counter_ids, counts, _ = self.unpacked(level, inbox)
        order = np.argsort(counter_ids)
        run_offsets = find_run_offsets(counter_ids[order])
        node = inbox["receiver"][0].as_py()
        return self.messages(
            level + 1,
            node,
            counter_ids[order[run_offsets[:-1]]],
            segment_sums(counts[order], run_offsets),
        )

    def _settle(self, level: int, inbox: pa.Table) -> pa.Table:
        counter_ids, counts, offsets = self.unpacked(level, inbox)
        order = np.argsort(counter_ids.astype(np.uint32))
        run_offsets = find_run_offsets(counter_ids[order])
        totals = np.empty(len(counter_ids), np.int64)
        totals[order] = np.repeat(
            segment_sums(counts[order], run_offsets), np.diff(run_offsets)
        )
        return self._answers(level, inbox, counter_ids, totals, offsets)

    def _pass_back(self, level: int, inbox: pa.Table, response: pa.Table) -> pa.Table:
        (counter_ids, _, offsets), (repeated_ids, totals, _) = self.unpacked(
            level, inbox
        ), self.unpacked(level + 1, response)
        indices = (
            pc.index_in(counter_ids, pa.array(repeated_ids)).fill_null(-1).to_numpy()
        )
        return self._answers(
            level, inbox, counter_ids, np.append(totals, 1)[indices], offsets
        )

    def _answers(self, level: int, inbox: pa.Table, *payload: np.ndarray) -> pa.Table:
        counter_ids, totals, offsets = payload
        sizes = segment_sums(totals > 1, offsets)
        endpoints = (inbox[column].to_numpy() for column in ("sender", "receiver"))
        return self._packed(
            level,
            *endpoints,
            counter_ids[totals > 1],
            totals[totals > 1],
            sizes_to_offsets(sizes),
        ).filter(sizes > 0)
