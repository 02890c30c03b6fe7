"""Python stages over wide rows: one row is handled at a time, and results leave in small batches.

A result can be many times larger than its row (floats from bytes, large masks from small frames), so a
batch of results is bounded by its own bytes, not by the number of rows that came in together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes and rows after which results are handed on.
RESULT_BYTES, RESULT_ROWS = 4 * 1024 * 1024, 1_000


def _size(result: dict) -> int:
    """Bytes of the binary values and number arrays of one result."""
    return sum(getattr(v, "nbytes", 0) or (len(v) if isinstance(v, bytes) else 0) for v in result.values())


def result_batches(batch, per_row: Callable[[dict], Iterable[dict]], schema: T.StructType, keep: Sequence[str] = ()) -> Iterator:
    """The results of ``per_row`` for every row of an Arrow ``batch``, in small Arrow batches of ``schema``.

    Columns named in ``keep`` are those of the row that a result came from.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    types, results, source = to_arrow_schema(schema), [], []

    def handed_on():
        rows = pa.array(source, pa.int32())
        columns = [
            batch.column(f.name).take(rows) if f.name in keep else pa.array([r.get(f.name) for r in results], types.field(f.name).type)
            for f in schema.fields
        ]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    held = 0
    names = batch.schema.names
    for i in range(batch.num_rows):
        row = {name: column[i].as_py() for name, column in zip(names, batch.columns)}
        for result in per_row(row):
            results.append(result)
            source.append(i)
            held += _size(result)
            if held >= RESULT_BYTES or len(results) >= RESULT_ROWS:
                yield handed_on()
                results, source, held = [], [], 0
    if results:
        yield handed_on()


def map_rows(rows: DataFrame, per_row: Callable[[dict], Iterable[dict]], schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """The results of ``per_row(row)``, zero or more dicts of ``schema``'s fields, for every row of ``rows``.

    Columns named in ``keep`` pass through.  The plan stays narrow.
    """
    from ..session import prepare_python_stages

    prepare_python_stages(rows.sparkSession)

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            yield from result_batches(batch, per_row, schema, keep)

    return rows.mapInArrow(run, schema)
