"""Repeated passages: removes what an earlier text, or the same one, already said.

Every byte that lies in a string of ``length`` bytes with an earlier
occurrence is removed.  The index is a sparse suffix array: of all suffixes,
only those that begin a stretch are kept, where a stretch is the run of
positions whose next ``length`` bytes have their smallest hash of ``SEED``
bytes in one place.  Equal strings therefore meet in the index whatever
surrounds them.

* Each batch of texts makes its own sorted array.  Arrays are spread over the
  cluster by hash and kept in levels: a new array is merged with a level of its
  own size, the result with the next, and so on.  Of equal stretches a merge
  keeps the earliest; the others are repeats.
* Stretches that share a seed but differ around it are compared string by
  string, in levels of the same kind.  A seed in very many texts is dealt
  out over several tasks, each of which compares a part of the strings.

No position is skipped and no group is cut short, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.text_blocks import EXACT_CODES, inverse_powers, mixed, powers
from airtime.plans.workspace import written_once

#: Bytes of the substring whose smallest hash places a string in the index.
SEED = 24
#: Different stretches around one seed that one task compares.
TOGETHER = 50_000
#: Hash ranges that the index is dealt into, for each shuffle partition.
RANGES = 4


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(EXACT_CODES[data] * powers(len(data)), dtype=np.uint64)])


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (width - step)], x[width - step :]) if step < width else x


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(seed, content, start, size) of the stretches of a text: the hashes of
    their seed and of all their strings, and which positions they cover."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    sums, inverse = _sums(data), inverse_powers(len(data))
    seeds = mixed((sums[SEED:] - sums[:-SEED]) * inverse[: len(data) - SEED + 1])
    # The low bits tell equal seeds in one string apart; the leftmost wins.  They
    # count from the start of a part of the text, and parts overlap by one string.
    low, width = np.uint64(0xFFFF), length - SEED + 1
    parts = []
    for first in range(0, len(seeds) - width + 1, 0x10000 - width + 1):
        part = seeds[first : first + 0x10000]
        placed = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        parts.append(first + (_smallest(placed, width) & low).astype(np.int64))
    chosen = np.concatenate(parts)
    start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    size = np.diff(np.concatenate([start, [len(chosen)]]))
    content = mixed((sums[start + size + length - 1] - sums[start]) * inverse[start])
    return seeds[chosen[start]] >> np.uint64(16), content, start, size


class Levels:
    """Sorted arrays of entries (key, content, doc, twin, place), each at least
    twice as long as the next.  Of entries with one key and content the
    earliest stays; ``repeats`` collects the others."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.repeats: list[np.ndarray] = []

    def _merged(self, parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        if rows.shape[1] < 2:
            return rows
        new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
        leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again = ~new & (rows[2:] != rows[2:, leader]).any(axis=0)
        self.repeats.append(rows[2:, again])
        return rows[:, new]

    def add(self, entries: np.ndarray) -> None:
        entries = self._merged([entries])
        while self.levels and self.levels[-1].shape[1] < 2 * entries.shape[1]:
            entries = self._merged([self.levels.pop(), entries])
        self.levels.append(entries)

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All entries that stay, and (doc, twin, place) of the repeats."""
        rest = self._merged(self.levels) if self.levels else np.zeros((5, 0), np.int64)
        repeats = np.concatenate([np.zeros((3, 0), np.int64), *self.repeats], axis=1)
        return rest, repeats


def _in_batches(columns: dict[str, np.ndarray], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    total = len(next(iter(columns.values())))
    for at in range(0, total, rows):
        yield pa.record_batch({name: np.ascontiguousarray(column[at : at + rows]) for name, column in columns.items()})


def _index(texts: DataFrame, length: int, ranges: int) -> DataFrame:
    """Each batch's sorted array, cut by hash range."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                parts = []
                for doc, twin, text in zip(*(c.to_pylist() for c in rows.columns)):
                    seed, content, start, size = stretches(text, length)
                    same = np.ones(len(start), np.int64)
                    parts.append(np.stack([seed.view(np.int64), content.view(np.int64), doc * same, twin * same, start * 256 + size]))
                entries = np.concatenate(parts, axis=1)
                entries = entries[:, np.lexsort((*entries[::-1], entries[0] % ranges))]
                bounds = np.searchsorted(entries[0] % ranges, np.arange(ranges + 1))
                used = np.flatnonzero(np.diff(bounds))
                offsets = np.append(bounds[used], bounds[-1]).astype(np.int32)
                names = ["key", "content", "doc", "twin", "place"]
                lists = {n: pa.ListArray.from_arrays(offsets, np.ascontiguousarray(row)) for n, row in zip(names, entries)}
                if len(used):
                    yield pa.record_batch({"range": used.astype(np.int64)} | lists)

    columns = ", ".join(f"{x} array<long>" for x in ("key", "content", "doc", "twin", "place"))
    return texts.mapInArrow(arrays, f"range long, {columns}")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges arrays into levels; names the repeated stretches (``parts`` 0) and
    those to compare string by string, with the number of tasks to do it in."""
    levels = Levels()
    for batch in batches:
        for k in range(batch.num_rows):
            levels.add(np.stack([batch.column(c)[k].values.to_numpy() for c in range(1, 6)]))
    rest, repeats = levels.finish()
    _, which, count = np.unique(rest[0], return_inverse=True, return_counts=True)
    unsure = count[which] > 1
    found = np.concatenate([repeats, rest[2:, unsure]], axis=1)
    key = np.concatenate([np.zeros(repeats.shape[1], np.int64), rest[0, unsure]])
    parts = np.concatenate([np.zeros(repeats.shape[1], np.int64), 1 + count[which][unsure] // TOGETHER])
    yield from _in_batches({"doc": found[0], "twin": found[1], "place": found[2], "key": key, "parts": parts})


def _strings_compared(length: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                doc, twin, start, part, parts = (rows.column(c).to_numpy() for c in range(5))
                content = rows.column(5).to_pylist()
                data = np.frombuffer(b"".join(content), np.uint8)
                sizes = np.array([len(x) for x in content])
                strings = sizes - length + 1
                row = np.repeat(np.arange(len(content)), strings)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                first = (np.cumsum(sizes) - sizes)[row] + offset
                sums = _sums(data)
                hashes = mixed((sums[first + length] - sums[first]) * inverse_powers(len(data))[first]).view(np.int64)
                mine = hashes % parts[row] == part[row]
                row, offset, hashes = row[mine], offset[mine], hashes[mine]
                levels.add(np.stack([hashes, np.zeros_like(hashes), doc[row], twin[row], start[row] + offset]))
        _, repeats = levels.finish()
        repeats = repeats[:, np.lexsort(repeats[::-1])]
        # Neighbouring strings of one text become one span.
        if repeats.shape[1]:
            step = np.diff(repeats, axis=1)
            new = np.concatenate([[True], (step[:2] != 0).any(axis=0) | (step[2] > 1)])
            last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])
            first = repeats[:, new]
            yield from _in_batches({"doc": first[0], "twin": first[1], "start": first[2], "end": repeats[2, last] + length})

    return compared


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` of each document, its text as UTF-8 (``data``), what is left of
    it (``kept``), and the removed ``spans`` (start, end), in bytes.

    A string is earlier if its doc_id is smaller, or it starts earlier in the
    same document.  Matches do not cross documents.  A null text is empty, and
    a null doc_id comes first.  Rows with one doc_id and different texts are
    ordered by a hash of the text; rows that are equal in both are one document
    and have the same result.  doc_id must be a whole number.
    """
    spark = documents.sparkSession
    twins = not documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        (F.xxhash64("text") if twins else F.lit(0).cast("long")).alias("twin"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
        "doc_id",
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = _index(texts.select("doc", "twin", "data"), length, RANGES * partitions).repartition(partitions, "range")
    found = written_once(index.mapInArrow(_compared, "doc long, twin long, place long, key long, parts long"), "stretches")

    start, size = F.shiftright("place", 8), F.col("place").bitwiseAND(255)
    unsure = found.where("parts > 0").groupBy("doc", "twin")
    unsure = unsure.agg(F.collect_list(F.struct(start.alias("start"), size.alias("size"), "key", "parts")).alias("marks"))
    marked = texts.join(unsure, ["doc", "twin"]).select("doc", "twin", "data", F.explode("marks").alias("m"))
    strings = marked.select(
        "doc",
        "twin",
        F.col("m.start").alias("start"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("m.parts") - 1)).alias("part"),
        F.col("m.parts").alias("parts"),
        F.substring("data", (F.col("m.start") + 1).cast("int"), (F.col("m.size") + length - 1).cast("int")).alias("content"),
        F.col("m.key").alias("key"),
    )
    dealt = strings.repartition(partitions, "key", "part").drop("key")
    spans = dealt.mapInArrow(_strings_compared(length), "doc long, twin long, start long, end long")
    whole = found.where("parts = 0").select("doc", "twin", start.alias("start"), (start + size + length - 1).alias("end"))
    removed = whole.union(written_once(spans, "repeated_strings")).groupBy("doc", "twin")
    removed = removed.agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    joined = texts.join(removed, ["doc", "twin"], "left")
    return joined.select("doc_id", "data", _united(F.col("found")).alias("spans")).withColumn("kept", _rest("data", "spans"))


def _united(spans: Column) -> Column:
    """Sorted spans, those that touch or overlap joined into one."""

    @F.pandas_udf("array<struct<start:bigint,end:bigint>>")
    def united(column):
        import pandas as pd

        result = []
        for found in column:
            joined: list[dict] = []
            for span in found if found is not None else []:
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append({"start": span["start"], "end": span["end"]})
            result.append(joined)
        return pd.Series(result)

    return united(spans)


def _rest(data: str, spans: str) -> Column:
    """``data`` without its ``spans``."""
    whole = F.length(data).cast("long")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(whole))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(spans) == 0, F.col(data)).otherwise(F.aggregate(pieces, F.lit(b""), lambda x, y: F.concat(x, y)))


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, in strings of 100 bytes, and a digest of the rest."""
    result = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    return result.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
