"""Helpers for running Python UDFs over Arrow batches while passthrough columns stay in the JVM."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

# Python objects use many times the memory of Arrow values, so batches are converted in chunks of this size.
_MAX_CHUNK_BYTES = 2 * 2**20


def with_computed_fields(
    df: DataFrame,
    input_col: Column,
    schema: pa.Schema,
    batch_fn: Callable[[Iterator[list]], Iterable[Iterable[Sequence]]],
) -> DataFrame:
    """Add the fields in `schema`, computed from `input_col`, replacing existing columns with the same names.

    `batch_fn` is called once per task. For each chunk of input values, it yields one tuple per value.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in batch_fn(
            chunk for batch in batches for chunk in _iter_chunks(batch)
        ):
            yield to_record_batch(results, schema).to_struct_array()

    # Mark the UDF as nondeterministic so that filtering on an output field does not evaluate it twice.
    compute_udf = arrow_udf(
        process_batches, from_arrow_schema(schema)
    ).asNondeterministic()
    temp_col = f"_fields_{uuid.uuid4().hex}"
    output_cols = {name: col(temp_col)[name] for name in schema.names}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def elementwise(function: Callable) -> Callable[[Iterator[list]], Iterable[Iterable]]:
    """Wrap a per-value `function` as a batch function for `with_computed_fields`."""
    return lambda chunks: (map(function, chunk) for chunk in chunks)


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def iter_tuples(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow table as tuples of the given columns."""
    return zip(*(table[column].to_pylist() for column in columns))


def _iter_chunks(values: pa.Array) -> Iterator[list]:
    if len(values) < 2 or values.nbytes <= _MAX_CHUNK_BYTES:
        yield values.to_pylist()
    else:
        yield from _iter_chunks(values[: len(values) // 2])
        yield from _iter_chunks(values[len(values) // 2 :])
