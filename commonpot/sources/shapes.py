"""Parse country geometries from 2D WKB polygons and multipolygons into rings of vertices."""

import io
import math
import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WKB byte order and geometry type codes.
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6

_POLYGONS_TYPE = "array<array<array<struct<x:double,y:double>>>>"
_ARROW_POLYGONS_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)

Ring = list[tuple[float, float]]


def parse_polygons(boundaries_df: DataFrame) -> DataFrame:
    """Return the `name` and `rings` of each polygon, skipping unnamed or unparseable geometries."""

    @F.arrow_udf(_POLYGONS_TYPE)
    def decode_wkb_polygons(geometries: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_wkb(wkb.as_py() or b"") for wkb in geometries],
            _ARROW_POLYGONS_TYPE,
        )

    decoded_df = boundaries_df.where(F.col("boundary_name").isNotNull()).select(
        F.col("boundary_name").alias("name"),
        F.explode_outer(decode_wkb_polygons("geometry_wkb")).alias("rings"),
    )
    return decoded_df.where(F.col("rings").isNotNull())


def _decode_wkb(wkb: bytes) -> list[list[Ring]]:
    stream = io.BytesIO(wkb)
    try:
        byte_order, geometry_type, count = _read_header(stream)
        if geometry_type == _WKB_MULTIPOLYGON:
            return [_read_polygon(stream, *_read_header(stream)) for _ in range(count)]
        return [_read_polygon(stream, byte_order, geometry_type, count)]
    except (KeyError, ValueError, struct.error):
        return []


def _read_header(stream: io.BytesIO) -> tuple[str, int, int]:
    byte_order = _BYTE_ORDERS[stream.read(1)]
    return byte_order, *struct.unpack(f"{byte_order}II", stream.read(8))


def _read_polygon(
    stream: io.BytesIO, byte_order: str, geometry_type: int, ring_count: int
) -> list[Ring]:
    if geometry_type != _WKB_POLYGON:
        raise ValueError(f"geometry type {geometry_type} is no polygon")
    return [_read_ring(stream, byte_order) for _ in range(ring_count)]


def _read_ring(stream: io.BytesIO, byte_order: str) -> Ring:
    (count,) = struct.unpack(f"{byte_order}I", stream.read(4))
    vertices = [struct.unpack(f"{byte_order}dd", stream.read(16)) for _ in range(count)]
    if not all(math.isfinite(x) and math.isfinite(y) for x, y in vertices):
        raise ValueError("a corner is not finite")
    return vertices
