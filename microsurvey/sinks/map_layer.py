"""Map layers as shapefiles, the format that desktop GIS programs open.

Tasks encode the records in parallel. What is left for the driver is to pass
them on, one partition at a time, as a layer is one sequence of records. It is
read back in parallel, by way of the layer's index.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.functions.wkb import WKB_MULTIPOLYGON, WKB_POLYGON, describe_wkb, polygons_of
from microsurvey.session import materialize

# NAD83 in degrees, as GIS programs write it.
NAD83_TEXT = (
    'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
POLYGON, NOTHING = 5, 0
MAX_TEXT_BYTES = 254
# Field type, width and decimal places of numbers.
NUMBERS = {T.LongType(): (b"N", 20, 0), T.IntegerType(): (b"N", 11, 0), T.DoubleType(): (b"N", 24, 15)}
READ_AT_ONCE = 1000


def clockwise(ring: np.ndarray) -> bool:
    x, y = (ring - ring[0]).T
    return bool((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() < 0)


def encoded_shape(value: bytes | None) -> tuple[bytes, list[float] | None]:
    """A record's content and its bounds; outer rings run clockwise and holes the other way."""
    if not describe_wkb(value)[-1]:
        return struct.pack("<i", NOTHING), None
    rings = [ring if clockwise(ring) == (i == 0) else ring[::-1] for polygon in polygons_of(bytes(value)) for i, ring in enumerate(polygon)]
    points = np.concatenate(rings).astype("<f8")
    bounds = [*points.min(0), *points.max(0)]
    starts = np.cumsum([0, *map(len, rings[:-1])])
    head = struct.pack(f"<i4d2i{len(rings)}i", POLYGON, *bounds, len(rings), len(points), *starts)
    return head + points.tobytes(), bounds


def decoded_shape(content: bytes) -> bytes | None:
    """Well-known binary of a record; every ring that runs clockwise begins a polygon."""
    if struct.unpack_from("<i", content)[0] == NOTHING:
        return None
    parts, count = struct.unpack_from("<2i", content, 36)
    starts = struct.unpack_from(f"<{parts}i", content, 44)
    points = np.frombuffer(content, "<f8", 2 * count, 44 + 4 * parts).reshape(-1, 2)
    polygons: list[list[bytes]] = []
    for ring in np.split(points, starts[1:]):
        if clockwise(ring) or not polygons:
            polygons.append([])
        polygons[-1].append(struct.pack("<I", len(ring)) + ring.tobytes())
    found = [struct.pack("<BII", 1, WKB_POLYGON, len(p)) + b"".join(p) for p in polygons]
    return found[0] if len(found) == 1 else struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(found)) + b"".join(found)


def text_of(value: object) -> bytes:
    """A value as a field holds it, without padding."""
    if value is None or value != value:
        return b""
    if isinstance(value, str):
        return value.encode()[:MAX_TEXT_BYTES].decode(errors="ignore").encode()
    return np.format_float_positional(value, trim="0").encode()


def header(length: int, bounds: list[float]) -> bytes:
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length // 2) + struct.pack("<2i8d", 1000, POLYGON, *bounds, 0, 0, 0, 0)


def write_layer(df: DataFrame, path: str, column: str = "geometry") -> None:
    """Write ``df`` as ``path`` with the endings shp, shx, dbf, prj and cpg, replacing earlier files.

    Shapes that are null or invalid are left out, their rows stay. Field names
    have 10 characters at most. Texts lose trailing spaces and end at the last
    whole character within 254 bytes.
    """
    fields = [f for f in df.schema if f.name != column]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    longest = df.agg(F.count(F.lit(1)).alias("rows"), *(F.max(F.octet_length(F.rtrim(t))).alias(t) for t in texts)).first()
    kinds = [(b"C", min(max(longest[f.name] or 1, 1), MAX_TEXT_BYTES), 0) if f.name in texts else NUMBERS[f.dataType] for f in fields]
    names = [f.name for f in fields]

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shapes = [encoded_shape(v) for v in batch[column]]
            values = batch[names].astype(object).itertuples(index=False)
            rows = [b" " + b"".join(text_of(v).ljust(w) if k == b"C" else text_of(v).rjust(w) for v, (k, w, _) in zip(r, kinds)) for r in values]
            yield pd.DataFrame({"shape": [s for s, _ in shapes], "bounds": [b for _, b in shapes], "fields": rows})

    whole = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType))]
    prepared = df.withColumns({t: F.rtrim(t) for t in texts} | {n: F.col(n).cast("string") for n in whole})
    records = materialize(prepared.mapInPandas(encode, "shape binary, bounds array<double>, fields binary"))
    sides = [F.coalesce(f(F.get("bounds", F.lit(i))), F.lit(0.0)) for i, f in enumerate((F.min, F.min, F.max, F.max))]
    count, size, *bounds = records.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("shape") + 8), F.lit(0)), *sides).first()
    place, base = fs.FileSystem.from_uri(path)
    place.create_dir(base.rsplit("/", 1)[0])
    for ending, content in (("prj", NAD83_TEXT), ("cpg", "UTF-8")):
        with place.open_output_stream(f"{base}.{ending}") as out:
            out.write(content.encode())
    shp, shx, dbf = (place.open_output_stream(f"{base}.{ending}") for ending in ("shp", "shx", "dbf"))
    with shp, shx, dbf:
        shp.write(header(100 + size, bounds))
        shx.write(header(100 + 8 * count, bounds))
        today = date.today()
        width = 1 + sum(w for _, w, _ in kinds)
        dbf.write(struct.pack("<4BIHH20x", 3, today.year - 1900, today.month, today.day, count, 33 + 32 * len(fields), width))
        for name, (kind, w, decimals) in zip(names, kinds):
            dbf.write(struct.pack("<11sc4xBB14x", name.encode(), kind, w, decimals))
        dbf.write(b"\r")
        at = 50
        for number, row in enumerate(records.toLocalIterator(), 1):
            words = len(row["shape"]) // 2
            shp.write(struct.pack(">2i", number, words) + bytes(row["shape"]))
            shx.write(struct.pack(">2i", at, words))
            dbf.write(bytes(row["fields"]))
            at += words + 4
        dbf.write(b"\x1a")


def read_layer(spark: SparkSession, path: str, schema: T.StructType, column: str = "geometry") -> DataFrame:
    """Read a layer written by :func:`write_layer`; ``schema`` names its fields in order, then the shape."""
    place, base = fs.FileSystem.from_uri(path)
    with place.open_input_stream(f"{base}.dbf") as table:
        count, start, width = struct.unpack_from("<IHH", table.read(32), 4)
        widths = [table.read(32)[16] for _ in schema.fields[:-1]]
    readers = [str if isinstance(f.dataType, T.StringType) else float if isinstance(f.dataType, T.DoubleType) else int for f in schema.fields[:-1]]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, base = fs.FileSystem.from_uri(path)
        shp, shx, dbf = (place.open_input_file(f"{base}.{ending}") for ending in ("shp", "shx", "dbf"))
        with shp, shx, dbf:
            for first in (int(i) for batch in batches for i in batch["id"]):
                n = min(READ_AT_ONCE, count - first)
                index = np.frombuffer(shx.read_at(8 * n, 100 + 8 * first), ">i4").reshape(-1, 2).astype(np.int64) * 2
                begin, end = int(index[0, 0]), int(index[-1].sum()) + 8
                shapes, table = shp.read_at(end - begin, begin), dbf.read_at(n * width, start + first * width)
                rows = []
                for i, (at, size) in enumerate(index):
                    values, place_in_row = [], i * width + 1
                    for w, reader in zip(widths, readers):
                        text = table[place_in_row : place_in_row + w].decode().rstrip(" ")
                        values.append(reader(text) if text else None)
                        place_in_row += w
                    rows.append((*values, decoded_shape(shapes[at - begin + 8 : at - begin + 8 + size])))
                yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    return spark.range(0, count, READ_AT_ONCE).mapInPandas(read, schema)
