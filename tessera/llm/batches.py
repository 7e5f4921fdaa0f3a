"""Arrow-batched Python steps over documents, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.runtime import cut_lineage

SLICE_ROWS = 512
SLICE_BYTES = 2 << 20


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a table folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_bytes(text: str) -> F.Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(bytearray()))


def examples_of(
    documents: DataFrame, labels: DataFrame, id: str, text: str, label: str, max_examples: int
) -> DataFrame:
    """Labelled texts as ``id``, ``label`` and ``text`` bytes, stored for repeated use.

    Labels beyond about ``max_examples`` are thinned evenly by a hash of their
    id, so that the labels sent to every task have a fixed bound.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label IS NOT NULL")
    share = min(1.0, max_examples / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = documents.select(F.col(id).alias("id"), text_bytes(text).alias("text"))
    return cut_lineage(texts.join(F.broadcast(known), "id").select("id", "label", "text"))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice holds many rows or, beyond one row, many bytes."""
    sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (i - start >= SLICE_ROWS or held + size > SLICE_BYTES):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    text: str,
    make: Callable[[], Callable[[list[bytes]], Sequence[Any]]],
    result: str,
) -> DataFrame:
    """Replace the text column by computed columns, one value per row.

    ``make`` runs once per task and returns a function from the texts of a
    slice, as UTF-8 bytes, to one sequence per column of the DDL ``result``.
    Every other column passes through unchanged.
    """
    kept = [c for c in rows.columns if c != text]
    schema = StructType([*(rows.schema[c] for c in kept), *StructType.fromDDL(result)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or make()
            for part in slices(batch, text):
                columns = compute(part.column(text).to_pylist())
                made = [pa.array(v, f.type) for v, f in zip(columns, list(arrow)[len(kept) :])]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).cast(arrow.field(c).type) for c in kept), *made], schema=arrow
                )

    return rows.select(*kept, text_bytes(text).alias(text)).mapInArrow(run, schema)
