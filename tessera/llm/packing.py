"""Pack tokenised documents into sequences of fixed length: concatenate and cut.

One pass encodes the documents and numbers the tokens inside each partition.
Prefix sums over the partitions' totals then place every document on one long
line of tokens, which is cut at every multiple of the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.batches import slices, text_bytes
from tessera.llm.tokens import byte_tokens
from tessera.runtime import cut_lineage

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def encoded_documents(documents: DataFrame, vocabulary: str, id: str, text: str) -> DataFrame:
    """Token ids of every document, with its partition and its place there.

    The ids end with one token that closes the document.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([documents.schema[id], *StructType.fromDDL("part int, place long, doc_tokens long, ids binary")])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, place = byte_tokens(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, text):
                made = [
                    np.append(tokens.encode(t.as_py().decode("utf-8", "replace")), tokens.type.type(END_OF_DOCUMENT))
                    for t in rows.column(text)
                ]
                sizes = np.array([len(m) for m in made], np.int64)
                starts = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(id).cast(arrow.field(id).type),
                        pa.array(np.full(len(made), part), pa.int32()),
                        pa.array(starts),
                        pa.array(sizes),
                        pa.array([m.tobytes() for m in made], pa.binary()),
                    ],
                    schema=arrow,
                )

    return documents.select(id, text_bytes(text).alias(text)).mapInArrow(encode, schema)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Lay all documents end to end and cut them into sequences.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer. Every sequence
    but the last is full. Returns one row per piece of a document: the id,
    ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text is
    one closing token; repeated rows are packed each.
    """
    encoded = cut_lineage(encoded_documents(documents, vocabulary, id, text))
    width = byte_tokens(vocabulary).type.itemsize
    # One row per partition of the input, small enough to order in one task and to send to all.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = encoded.join(F.broadcast(totals.select("part", before.alias("before"))), "part").select(
        id, (F.col("before") + F.col("place")).alias("place"), "doc_tokens", "ids"
    )
    schema = StructType(
        [
            documents.schema[id],
            *StructType.fromDDL(
                "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
            ),
        ]
    )
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "ids"):
                pieces, source = [], []
                for row, (place, size, ids) in enumerate(
                    zip(*(rows.column(c).to_pylist() for c in ("place", "doc_tokens", "ids")))
                ):
                    ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                    start = 0
                    while start < size:
                        sequence, offset = divmod(place + start, sequence_tokens)
                        length = min(size - start, sequence_tokens - offset)
                        pieces.append((start, length, crc32(ids[start : start + length]), size, sequence, offset))
                        source.append(row)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(id).take(pa.array(source, pa.int64())).cast(arrow.field(id).type),
                        *(pa.array(column, pa.int64()) for column in zip(*pieces)),
                    ],
                    schema=arrow,
                )

    return placed.mapInArrow(cut, schema)
