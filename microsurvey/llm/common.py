"""Shared helpers: tables in, texts through Arrow batches, intermediates in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from microsurvey.session import ensure_checkpoint_dir, table_path

# Rows whose values and results a task holds as Python objects at a time.
SLICE = 250
# Bytes of rows that Spark hands to a task's Python worker at a time, unless the session has its own limit.
BATCH_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The intermediates written inside each open call of ``settled``.
_written: list[list[str]] = []


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate once into the shared checkpoint folder and read it back.

    Later stages then neither recompute its lineage nor depend on the
    executors that made it, and each reads only the columns it needs.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame]) -> DataFrame:
    """Store the result of ``make`` and delete the intermediates that it wrote."""
    _written.append([])
    try:
        found = make()
        made = len(_written[-1])
        result = stored(found)
    finally:
        paths = _written.pop()
    spark = result.sparkSession
    for path in paths[:made]:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
    if _written:
        _written[-1] += paths[made:]
    return result


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands rows to Python in batches of limited size, as texts can be long."""
    session = rows.sparkSession.conf
    if session.get(BATCH_CONF, None) is None:
        session.set(BATCH_CONF, str(BATCH_BYTES))
    return rows


def map_texts(rows: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a function to every row, in Arrow batches.

    ``start`` runs once per task and returns the function, which takes the
    row's values and returns the values of ``schema``. Large results leave in
    several batches, so a task holds about one input batch at a time.
    """
    fields = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = [one(*row) for row in zip(*(c.to_pylist() for c in part.columns))]
                columns = zip(*made)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)
        pa.default_memory_pool().release_unused()

    return in_small_batches(rows).mapInArrow(run, schema)


def keep_rows(rows: DataFrame, columns: tuple[str, ...], start: Callable[[], Callable[..., bool]]) -> DataFrame:
    """The rows, with all their columns, for which a function of ``columns`` is true.

    ``start`` runs once per task and returns the function.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                values = zip(*(part.column(c).to_pylist() for c in columns))
                yield part.filter(pa.array([one(*v) for v in values], pa.bool_()))
        pa.default_memory_pool().release_unused()

    return in_small_batches(rows).mapInArrow(run, rows.schema)


def sample_of(rows: DataFrame, key: str, share: Column | float) -> DataFrame:
    """The rows whose hashed ``key`` falls into the first ``share`` of the hash range: the same rows on every run."""
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    return rows.where(place < (share if isinstance(share, Column) else F.lit(share)) * (1 << 30))
