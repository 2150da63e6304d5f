"""Record packing for shuffling small per-token records without Spark's per-row overhead.

Each task packs all of its records for a shard into a single row, called a packet. Spark groups the
packets by `shard`, and the receiving task unpacks them into one array.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import lengths_to_offsets, run_offsets

PACKET_SCHEMA = "kind string, shard long, size long, payload binary"

# Packets with fewer records than this rely on Spark's shuffle compression instead.
_COMPRESSION_THRESHOLD = 64


def pack_by_shard(
    kind: str, layout: np.dtype, shard: np.ndarray | int, **fields: np.ndarray
) -> pa.Table:
    """Pack records, given as one array per field, into one packet per shard, preserving order."""
    num_records = len(fields[layout.names[0]])
    records = np.empty(num_records, layout)
    for name in layout.names:
        records[name] = fields[name]
    shards = np.broadcast_to(shard, num_records)
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order].astype(np.int64)
    record_bytes = (
        records.view(np.uint8).reshape(num_records, layout.itemsize).take(order, axis=0)
    )
    offsets = run_offsets(shards)
    codec = pa.Codec("zstd")
    payloads = [
        _compress_records(record_bytes[start:end], codec)
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "kind": pa.repeat(kind, len(payloads)),
            "shard": shards[offsets[:-1]],
            "size": np.diff(offsets),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _compress_records(record_bytes: np.ndarray, codec: pa.Codec) -> bytes:
    """Compress each byte plane separately so that small integers take very little space."""
    if len(record_bytes) < _COMPRESSION_THRESHOLD:
        return record_bytes.tobytes()
    return b"".join(
        codec.compress(plane, asbytes=True)
        for plane in np.ascontiguousarray(record_bytes.T)
    )


def unpack_records(packets: pa.Table, kind: str, layout: np.dtype) -> np.ndarray:
    """Unpack all packets of the given kind into one structured array."""
    packets = packets.filter(pc.equal(packets["kind"], kind))
    offsets = lengths_to_offsets(packets["size"].to_numpy())
    record_bytes = np.empty((offsets[-1], layout.itemsize), np.uint8)
    codec = pa.Codec("zstd")
    for (start, end), payload in zip(pairwise(offsets), packets["payload"]):
        target = record_bytes[start:end]
        buffer = payload.as_buffer()
        if len(target) >= _COMPRESSION_THRESHOLD:
            target, buffer = target.T, codec.decompress(buffer, target.size)
        target[:] = np.frombuffer(buffer, np.uint8).reshape(target.shape)
    return record_bytes.reshape(-1).view(layout)


def filter_by_kind(packets_df: DataFrame, *kinds: str) -> DataFrame:
    """Return only the packets of the given kinds."""
    return packets_df.where(F.col("kind").isin(*kinds))
