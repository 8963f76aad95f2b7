"""Importance resampling: drawing the documents that are most like a target text.

Words and word pairs are hashed into buckets.  The logarithm of how much more
frequent a bucket is in the target than in the documents is its gain, and the
mean gain of a document is its weight.  Random noise (Gumbel) on the weights
turns taking the highest scores into drawing without replacement.

The lowest score that is still drawn is found by quickselect on the stored
scores: random pivots, exact counts of what lies below, at and above them,
and the next round within the part that holds the wanted place.  Only the
documents drawn are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.text_blocks import blocks, row_slices
from airtime.plans.workspace import written_once

#: Buckets that features are hashed into; their gains go to every task.
BUCKETS = 10_000
#: Pivots that each round of the selection compares all remaining scores with.
PIVOTS = 24
#: Words up to this many bytes are hashed together, longer ones one by one.
SHORT_WORD = 40

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are made of digits, letters and all characters beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_CRC_STEP = np.array([~zlib.crc32(bytes([b ^ 255])) & 0xFFFFFFFF ^ 0xFFFFFF for b in range(256)], np.uint32)


def _crc_after(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The state of CRC-32 after each slice of ``data``, from the state before it."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, state_now = starts[order], state[order]
    n_long = int(np.searchsorted(-lengths[order], -SHORT_WORD))
    for i in range(n_long):
        word = data[at[i] : ends[order[i]]]
        state_now[i] = ~zlib.crc32(word, ~int(state_now[i]) & 0xFFFFFFFF) & 0xFFFFFFFF
    counts = np.searchsorted(-lengths[order], -np.arange(SHORT_WORD))
    for k, end in enumerate(counts):
        if end <= n_long:
            break
        now = state_now[n_long:end]
        state_now[n_long:end] = _CRC_STEP[(now ^ data[at[n_long:end] + k]) & 255] ^ (now >> np.uint32(8))
    after = np.empty_like(state)
    after[order] = state_now
    return after


def text_features(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, pairs, firsts): the bucket of each word, that of the pair it
    forms with the next word (-1 for the last of a text), and where each text
    begins."""
    data = _LOWER[np.frombuffer(b" ".join(block) + b" ", np.uint8)]
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter(map(len, block), np.int64, len(block))
    firsts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)]))
    word = _crc_after(data, starts, ends, np.full(len(starts), 0xFFFFFFFF, np.uint32))
    pairs = np.full(len(starts), -1, np.int64)
    if len(starts):
        spaced = _CRC_STEP[(word[:-1] ^ np.uint32(32)) & 255] ^ (word[:-1] >> np.uint32(8))
        pairs[:-1] = ~_crc_after(data, starts[1:], ends[1:], spaced) % np.uint32(BUCKETS)
        last = firsts[1:][np.diff(firsts) > 0] - 1
        pairs[last] = -1
    return (~word % np.uint32(BUCKETS)).astype(np.int64), pairs, firsts


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for rows in row_slices(batches):
            for block in blocks(rows.column(0).to_pylist()):
                words, pairs, _ = text_features(block)
                sums += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": sums})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(ours.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(ours.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weighted(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each text's features, rounded down; 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_none = np.append(gain, 0)
        for rows in row_slices(batches):
            found = [np.zeros((2, 0), np.int64)]
            for block in blocks(rows.column(1).to_pylist()):
                words, pairs, firsts = text_features(block)
                sums = np.concatenate([[0], np.cumsum(with_none[words] + with_none[pairs])])
                found.append(np.stack([np.diff(firsts), np.diff(sums[firsts])]))
            n_words, total = np.concatenate(found, axis=1)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = total // np.maximum(n_features, 1)
            yield pa.record_batch({"doc_id": rows.column(0), "n_words": n_words, "n_features": n_features, "weight": weight})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel number drawn by a checksum of the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def nth_key(rows: DataFrame, n: int) -> Column:
    """The ``n``-th smallest value, from 1, of the struct column ``key``, whose values all differ."""
    fields, key = rows.schema["key"].dataType, F.col("key")
    part, before, trial = rows, 0, 0
    low = high = None
    while True:
        drawn = part.orderBy(F.xxhash64("key", F.lit(trial)), "key").limit(PIVOTS).select("key").collect()
        pivots = [F.struct(*(F.lit(r["key"][f.name]).cast(f.dataType).alias(f.name) for f in fields)) for r in drawn]
        below = part.agg(*(F.count_if(key < pivot) for pivot in pivots)).first()
        places = sorted((before + count + 1, i) for i, count in enumerate(below))
        for place, i in places:
            if place == n:
                return pivots[i]
            if place < n:
                before, low = place, pivots[i]
        high = next((pivots[i] for place, i in places if place > n), high)
        part = rows if low is None else rows.where(key > low)
        part = part if high is None else part.where(key < high)
        trial += 1


def with_ranks(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank``, from 1, in one order of all.

    Spark deals the rows out by range and sorts each part; the stored parts'
    sizes then say where each begins."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = written_once(placed, "ranked").withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(parts, "_part").withColumn("rank", rank).drop("_part", "_place", "_before")


def resampled(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents``.

    ``target`` has the texts to come close to.  Of the documents with
    ``least_words`` words or more, ``percent`` per cent are drawn: those with
    the highest scores, ranked from 1; all others have a null rank.  Equal
    scores go by doc_id, null last.

    A null or empty text has no features and weight 0.  Without any text in
    ``target`` the gains say how rare a bucket is.  Rows that repeat a doc_id
    are separate documents.  Other columns are ignored.
    """
    scores = weighted(documents, gains(bucket_counts(documents), bucket_counts(target)))
    scores = scores.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scores = written_once(scores.withColumn("row", F.monotonically_increasing_id()), "scores")
    key = F.struct((-F.col("score")).alias("score"), F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    scores = scores.withColumn("key", key)
    able = scores.where(F.col("n_words") >= least_words)
    n_drawn = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n_drawn:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.col("key") <= nth_key(able.select("key"), n_drawn))
    ranked = with_ranks(scores.where(drawn).select(*columns, "key"), ["key"])
    return ranked.select(*columns, "rank").union(scores.where(~drawn).select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the ``documents`` table drawn by likeness to the ``benchmark`` texts."""
    return resampled(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
