"""Token counts of documents in flat token files, found by their end-of-document ids.

A token file holds the ids of one document after another, each followed by a
separator, and no index. It is stored in blocks that ignore where documents end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.bpe import default_ranks, encode, read_ranks
from obsflow.llm.common import saved, table

BLOCK_TOKENS = 1 << 18
#: The first id that the 50,256-rank vocabulary leaves free.
SEPARATOR = 50256


def token_files(encoded: DataFrame, separator: int = SEPARATOR, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Flat token files, one per partition of ``encoded`` (doc_id, ids): (file, block, tokens, names).

    ``tokens`` holds unsigned 16-bit ids, or 32-bit ones if the separator does
    not fit. ``names`` lists the ids of the documents that end in the block, to
    label results; it says nothing of where they end.
    """
    kind = "<u2" if separator < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, held, size, ends, names = TaskContext.get().partitionId(), 0, [], 0, [], []
        end = np.array([separator], kind)

        def full(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal block, held, size, ends, names
            if size < least or not size:
                return
            tokens = np.concatenate(held)
            for first in range(0, len(tokens) if least == 1 else len(tokens) - block_tokens + 1, block_tokens):
                own = [n for n, e in zip(names, ends) if e < first + block_tokens]
                names, ends = names[len(own):], ends[len(own):]
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([tokens[first:first + block_tokens].tobytes()]),
                                                  pa.array([own], pa.list_(pa.int64()))], ["file", "block", "tokens", "names"])
                block, done = block + 1, first + block_tokens
            held, size, ends = [tokens[done:]], max(0, len(tokens) - done), [e - done for e in ends]

        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                own = np.frombuffer(ids.as_py() or b"", "<u4").astype(kind)
                held += [own, end]
                size += len(own) + 1
                names.append(name)
                ends.append(size - 1)
                yield from full(block_tokens)
        yield from full(1)

    return encoded.select("doc_id", "ids").mapInArrow(run, "file long, block long, tokens binary, names array<long>")


def count_tokens(files: DataFrame, separator: int = SEPARATOR) -> DataFrame:
    """(doc_id, file, n_tokens) of every document in ``files``, the separator not counted.

    Each block is searched at once. A running sum of block sizes turns places
    in a block into places in the file, and the last separator before a block
    tells how much of its first document lies in earlier blocks. Tokens after
    the last separator of a file belong to no document.
    """
    kind = "<u2" if separator < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [np.frombuffer(x.as_py(), kind) for x in batch.column("tokens")]
            places = [np.flatnonzero(b == separator) for b in blocks]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), batch.column("names"), pa.array([len(b) for b in blocks], pa.int64()),
                 pa.array(places, pa.list_(pa.int64()))], ["file", "block", "names", "size", "places"])

    found = files.mapInArrow(run, "file long, block long, names array<long>, size long, places array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last = F.max(F.col("begin") + F.array_max("places")).over(before)
    found = found.withColumn("last", F.coalesce(last, F.lit(-1)) - F.col("begin"))
    sizes = F.transform("places", lambda p, i: p - F.when(i == 0, F.col("last")).otherwise(F.get("places", i - 1)) - 1)
    return found.select("file", F.inline(F.arrays_zip(F.col("names").alias("doc_id"), sizes.alias("n_tokens")))).select("doc_id", "file", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Writes all documents to flat token files and counts the tokens of each from the files alone."""
    encoded = encode(table(spark, sf_dir, "documents").select("doc_id", "text"), read_ranks(ranks_path or default_ranks()))
    return count_tokens(saved(token_files(encoded), "token_files"))
