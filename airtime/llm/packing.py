"""Packing: documents become token sequences of one length without padding.

All documents are laid end to end.  A first pass tokenises them and adds up
the tokens of each partition; running sums of those totals say where every
partition begins.  A second pass cuts the stream into windows of equal length
and writes one record for each piece of a document between two cuts.  What is
left after the last full window is cut into powers of two, which need no
padding either.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.plans.workspace import written_once

#: How the vocabulary splits text before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Rows that are encoded and sent on together.
ROWS = 500


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def tokenised(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """(part, before, doc_id, ids): the 16-bit token ids of each text, ended
    by ``end_id``, and how many tokens its partition has before it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = _encoding(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [
                    np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype(np.uint16)
                    for text in rows.column(1).to_pylist()
                ]
                sums = before + np.cumsum([0] + [len(x) for x in ids])
                before = int(sums[-1])
                yield pa.record_batch(
                    {
                        "part": np.full(len(ids), part, np.int64),
                        "before": sums[:-1].astype(np.int64),
                        "doc_id": rows.column(0),
                        "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"part long, before long, doc_id {kind}, ids binary")


def tail_cuts(total: int, length: int) -> list[int]:
    """Where sequences begin after the last full one: the rest in powers of two."""
    at, cuts = total - total % length, []
    for bit in reversed(range(length.bit_length())):
        if (total - at) >> bit:
            cuts.append(at)
            at += 1 << bit
    return cuts


def packed(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``sequence_id`` and ``offset`` say where the piece lies, ``start`` how many
    tokens its document has before it, ``length`` how many it has, ``ids`` its
    ids as little-endian unsigned 32-bit numbers, and ``doc_tokens`` the length
    of the document with its end id.  Sequences hold ``length`` tokens, but for
    the last few, which hold a power of two.  A null or empty text is its end
    id alone; rows that repeat a doc_id are separate documents.
    """
    tokens = written_once(tokenised(documents, vocabulary, end_id), "tokens")
    totals = (
        tokens.groupBy("part")
        .agg(F.max(F.col("before") + F.length("ids") / 2).cast("long").alias("n"))
        .orderBy("part")
        .collect()
    )
    starts, total = {}, 0
    for part, n in totals:
        starts[part] = total
        total += n
    full, tail = total // length, np.array(tail_cuts(total, length), np.int64)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                found: list[list] = [[] for _ in range(7)]
                for part, before, doc_id, data in zip(*(c.to_pylist() for c in rows.columns)):
                    ids = np.frombuffer(data, np.uint16).astype("<u4")
                    first = starts[part] + before
                    last = first + len(ids)
                    cuts = np.arange((first // length + 1) * length, min(last, full * length + 1), length)
                    inside = tail[(tail > max(first, full * length)) & (tail < last)]
                    edges = [first, *cuts[cuts < last].tolist(), *inside.tolist(), last]
                    for begin, end in zip(edges[:-1], edges[1:]):
                        if begin < full * length:
                            sequence, offset = begin // length, begin % length
                        else:
                            k = int(np.searchsorted(tail, begin, "right")) - 1
                            sequence, offset = full + k, begin - int(tail[k])
                        piece = ids[begin - first : end - first].tobytes()
                        row = (doc_id, begin - first, end - begin, piece, len(ids), sequence, offset)
                        for column, value in zip(found, row):
                            column.append(value)
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                kinds = [rows.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(found, kinds)], names=names)

    return tokens.mapInArrow(
        cut,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packed(spark.read.parquet(f"{tables}/documents.parquet"), default_vocabulary())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
