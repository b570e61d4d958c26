"""Group large numbers of small integer records by key, shuffling them as compressed packets.

One Spark row per word would take several times the space of the corpus itself. Instead, each task partitions its
records into bins by key and emits one row per bin, and Spark groups those rows. This keeps the size of a record
close to its information content.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from walletlake.llm.tasks import arrow_schema

PACKETS = "route string, bin long, n_records int, content binary"

MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle that partitions records by key into `fan_out ** hops` bins.

    Records are the columns of an int64 matrix whose first row holds their non-negative keys. With too many bins,
    packets would shrink to single records, so each hop is limited to MAX_FAN_OUT targets. A hop removes one
    base-`fan_out` digit from the key and uses it as a digit of the bin id.
    """

    name: str
    fan_out: int
    hops: int

    @classmethod
    def to(cls, name: str, min_bins: int) -> "Route":
        """Create the route with the fewest hops that has at least `min_bins` bins."""
        hops = max(math.ceil(math.log(min_bins, MAX_FAN_OUT)), 1)
        return cls(name, math.ceil(min_bins ** (1 / hops)), hops)

    @property
    def bins(self) -> int:
        """The total number of bins."""
        return self.fan_out**self.hops

    def send(self, records: np.ndarray, origin: int, hop: int = 0) -> list[list]:
        """Pack records into the columns of PACKETS. `origin` is any integer evenly distributed across senders."""
        keys, digits = np.divmod(records[0], self.fan_out)
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        records = np.stack([keys[order], *(row[order] for row in records[1:])])
        counts = np.bincount(digits)
        used_digits = np.flatnonzero(counts)
        place_value = self.fan_out**hop
        origin = origin % self.bins
        target_bins = (
            origin + (used_digits - origin // place_value % self.fan_out) * place_value
        )
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _pack(records[:, start:end], compressor)
            for start, end in pairwise([0, *np.cumsum(counts[used_digits])])
        ]
        return [
            [self.name] * len(used_digits),
            target_bins.tolist(),
            counts[used_digits].tolist(),
            payloads,
        ]

    def receive(
        self,
        packets: DataFrame,
        func: Callable[[np.ndarray, int], Sequence],
        schema: str,
    ) -> DataFrame:
        """Map each bin to output columns with `func(records, bin_id)`. Other routes' packets pass through unchanged."""
        for hop in range(1, self.hops):
            packets = self._by_bin(packets, partial(self.send, hop=hop), PACKETS)
        return self._by_bin(packets, func, schema)

    def _by_bin(
        self,
        packets: DataFrame,
        func: Callable[[np.ndarray, int], Sequence],
        schema: str,
    ) -> DataFrame:
        output_schema = arrow_schema(schema)

        def process_bin(group):
            if group["route"][0].as_py() != self.name:
                return group
            decompressor = zstandard.ZstdDecompressor()
            payloads = zip(group["content"].to_pylist(), group["n_records"].to_pylist())
            records = np.concatenate(
                [_unpack(content, size, decompressor) for content, size in payloads],
                axis=1,
            )
            return pa.table(
                list(func(records, group["bin"][0].as_py())), schema=output_schema
            )

        return packets.groupBy("route", "bin").applyInArrow(process_bin, schema)


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records after delta encoding, zigzag encoding and byte shuffling, which produce long runs of zeros."""
    deltas = np.diff(records, axis=1, prepend=0)
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63), "<i8")
    return compressor.compress(
        zigzag.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _unpack(
    content: bytes, size: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    byte_planes = np.frombuffer(decompressor.decompress(content), np.uint8).reshape(
        -1, 8, size
    )
    zigzag = (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view("<u8")
        .reshape(-1, size)
    )
    return np.cumsum(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
    )
