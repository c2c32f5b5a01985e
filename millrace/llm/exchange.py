"""Shuffle integer values by 64-bit key from document blocks to the buckets that own the keys, and route responses back.

A block sends each key once, in one request per key range. If every block wrote to every bucket, the request count
would grow quadratically with the corpus. Fan-in and fan-out are therefore capped at `fan_out`: when there are more
blocks, each relay merges one key range from `fan_out` senders and splits it further, as in a butterfly network. A relay
or bucket holds about as much data as one block, and even a hot key in every document adds at most one entry per request.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from millrace.frames import project
from millrace.llm.arrays import lengths_to_offsets, run_starts
from millrace.llm.storage import MaterializedTable

REQUEST_SCHEMA = "sender bigint, bucket bigint, keys binary, numbers binary"
RESPONSE_SCHEMA = "sender bigint, bucket bigint, numbers binary"

DEFAULT_FAN_OUT = 256


class RoutingPlan:
    """Routes from blocks 0 to `blocks` - 1 to roughly as many buckets, using the fewest levels `fan_out` allows."""

    def __init__(self, blocks: int, fan_out: int = DEFAULT_FAN_OUT):
        if fan_out < 2:
            raise ValueError("A relay must merge at least two senders.")
        self.levels = next(levels for levels in count(1) if fan_out**levels >= blocks)
        self.fan = next(radix for radix in count(1) if radix**self.levels >= blocks)

    def parcels(
        self,
        sender: int,
        keys: np.ndarray,
        values: np.ndarray | None = None,
        level: int = 1,
    ) -> pa.Table:
        """Range-partition sorted `keys` into `REQUEST_SCHEMA` rows for a level. `values` has one column per key."""
        values = np.empty((0, len(keys)), np.int8) if values is None else values
        buckets = ((keys >> 32) * self.fan**self.levels >> 32).astype(
            np.int64
        ) // self.fan ** (self.levels - level)
        starts = np.flatnonzero(run_starts(buckets))
        spans = [slice(start, end) for start, end in zip(starts, [*starts[1:], None])]
        return pa.table(
            {
                "sender": np.full(len(spans), sender, np.int64),
                "bucket": buckets[starts],
                "keys": pa.array(
                    [pack(keys[span].view(np.int64)) for span in spans], pa.binary()
                ),
                "numbers": pa.array(
                    [pack(values[:, span]) for span in spans], pa.binary()
                ),
            }
        )


class Exchange:
    """A multi-level shuffle of requests. Relay inputs are materialized because they are reused to route responses."""

    def __init__(self, routes: RoutingPlan, parcels: DataFrame):
        self._fan, self._relayed = routes.fan, []
        for level in range(2, routes.levels + 1):
            self._relayed.append(MaterializedTable(parcels))
            parcels = self._at_receivers(self._relayed[-1].rows).applyInArrow(
                _make_relay(level, routes), REQUEST_SCHEMA
            )
        self.at_buckets: GroupedData = parcels.groupBy("bucket")

    def returned(self, answers: DataFrame) -> GroupedData:
        """Route `RESPONSE_SCHEMA` rows back, grouped by requesting block. Decode each group with `unpack_responses`."""
        for requests in reversed(self._relayed):
            responses = project(
                answers,
                "bucket",
                "numbers",
                senders="sender",
                span=f"bucket DIV {self._fan}",
            )
            cogrouped = self._at_receivers(requests.rows).cogroup(
                responses.groupBy("senders", "span")
            )
            answers = cogrouped.applyInArrow(_relay_responses, RESPONSE_SCHEMA)
        return answers.select("sender", "bucket", "numbers").groupBy("sender")

    def release(self) -> None:
        """Release the materialized relay inputs. Call this only once no pending result depends on them."""
        for requests in self._relayed:
            requests.release()

    def _at_receivers(self, parcels: DataFrame) -> GroupedData:
        return project(
            parcels, "*", senders=f"sender DIV {self._fan}", span="bucket"
        ).groupBy("senders", "span")


class RequestBatch:
    """The requests received by one relay or bucket, with their sorted distinct `keys`."""

    def __init__(self, parcels: pa.Table):
        request_keys = [unpack_keys(packed) for packed in parcels["keys"]]
        self.keys, inverse = np.unique(
            np.concatenate([np.empty(0, np.uint64), *request_keys]), return_inverse=True
        )
        offsets = lengths_to_offsets([len(keys) for keys in request_keys])
        self._parcels = parcels
        self._places = [inverse[start:end] for start, end in zip(offsets, offsets[1:])]

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Sum the values of all requests into one column per key. Requires at least one request."""
        total = None
        for key_idx, packed in zip(self._places, self._parcels["numbers"]):
            values = unpack(packed).reshape(-1, len(key_idx)).T
            if total is None:
                total = np.zeros((len(self.keys), values.shape[1]), dtype)
            total[key_idx] += values
        return total.T

    def answer(self, values: np.ndarray) -> pa.Table:
        """Build `RESPONSE_SCHEMA` rows that give each sender the columns of `values` for the keys it requested."""
        packed = pa.array(
            [pack(values[:, key_idx]) for key_idx in self._places], pa.binary()
        )
        return self._parcels.select(["sender", "bucket"]).append_column(
            "numbers", packed
        )


def unpack_responses(answers: pa.Table, key_count: int) -> np.ndarray:
    """Unpack all responses to a sender into one column per requested key. `key_count` must be at least 1."""
    parts = [unpack(packed) for packed in answers.sort_by("bucket")["numbers"]]
    values_per_key = sum(map(len, parts)) // key_count
    return np.hstack([part.reshape(values_per_key, -1) for part in parts])


def pack(values: np.ndarray) -> bytes:
    """Downcast integers to their narrowest dtype and compress them by byte plane; most planes are nearly constant."""
    max_magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    itemsize = next(
        itemsize for itemsize in (1, 2, 4, 8) if max_magnitude < 1 << 8 * itemsize - 1
    )
    downcast = np.ascontiguousarray(values, f"i{itemsize}").ravel()
    # Zigzag-encode so that the sign is not repeated in every byte plane. Short zstd matches cost more than they save.
    planes = (
        (downcast << 1 ^ downcast >> 8 * itemsize - 1)
        .view(np.uint8)
        .reshape(-1, itemsize)
        .T
    )
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    return bytes([itemsize]) + zstandard.ZstdCompressor(
        compression_params=params
    ).compress(planes.tobytes())


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode the output of `pack` into a flat integer array, keeping the downcast dtype."""
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    zigzag = planes.T.ravel().view(f"u{data[0]}")
    return (zigzag >> 1 ^ -(zigzag & 1)).view(f"i{data[0]}")


def unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode uint64 keys that were packed as signed integers."""
    return unpack(packed).astype(np.int64).view(np.uint64)


def _make_relay(level: int, routes: RoutingPlan) -> Callable[[pa.Table], pa.Table]:
    def relay_requests(parcels: pa.Table) -> pa.Table:
        batch = RequestBatch(parcels)
        return routes.parcels(
            parcels["senders"][0].as_py(), batch.keys, batch.sums(), level
        )

    return relay_requests


def _relay_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    batch = RequestBatch(parcels)
    return batch.answer(unpack_responses(answers, len(batch.keys)))
