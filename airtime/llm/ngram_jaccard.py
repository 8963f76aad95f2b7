"""Near-duplicate documents: a similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of n-grams
reaches a threshold.  The overlaps are a sparse matrix product, documents by
n-grams times its transpose, of which only a part is ever formed:

* Documents with equal sets are one row of the matrix.
* N-grams are put in one order for all documents: common ones last, then by
  hash.  Two sets that are similar enough share one of their first n-grams,
  where "first" follows from the size of each set, so only these entries are
  multiplied.
* A first product links every row to one row that shares much with it and has
  little of its own, as the original of a group of edited copies.  Once those
  links are verified, most of such a group is one component, and the second
  product forms pairs between components only.
* The order also says how much two sets can share at most: an n-gram that is
  the first they share leaves only what follows it in either set.  Entries
  whose rest is too short for every other set are left out of the second
  product, and pairs whose rest is too short for both sizes are not formed.
  So edited copies that differ too much from their original meet each other
  only where they share an edit.
* The second product adds up the overlap of each pair and discards pairs
  whose overlap, with all that could follow, is below the bound that their
  sizes set.
* What remains of either product is first compared by parities: each n-gram
  flips one of a fixed number of bits, so two sets differ in at least as many
  n-grams as their bits differ.  Only pairs that this does not rule out are
  verified on the whole sets, and only their texts are read again.

No step drops a link between different sets, so the components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.text_blocks import Words, blocks, mixed, row_slices
from airtime.operators.graph import smallest_reachable
from airtime.operators.joins import broadcast_if_bounded
from airtime.plans.workspace import Steps, written_once

#: N-grams in at least COMMON documents come last, by frequency.  The list of
#: them goes to every task, so it is bounded; any order gives the same result.
COMMON, MOST_COMMON = 8, 1_000_000
#: N-grams that a task counts together, which bounds its memory.
COUNTED = 2_000_000
#: Share of its first n-grams that a row has in common with the row that it
#: is compared with in the first product.  Links below it are found later.
CLOSE_SHARE = 0.3
#: Most row numbers, 8 bytes each, that are shipped to every executor.
NODES_MAX_ROWS = 2_000_000
#: Bits that tell sets apart before whole sets are compared, a multiple of 64.
PARITY_BITS = 1024

_STEPS = [np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def ngram_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for block in blocks(texts):
        words = Words(block)
        h = words.hashes
        grams = h[: max(0, len(h) - n + 1)].copy()
        for k in range(1, n):
            grams = mixed(grams * _STEPS[k % 4] + h[k : k + len(grams)])
        for first, end in zip(words.firsts[:-1], words.firsts[1:]):
            if end - first >= n:
                yield np.unique(grams[first : end - n + 1])
            elif end > first:
                whole = np.array([end - first], np.uint64)
                for word in h[first:end]:
                    whole = mixed(whole * _STEPS[0] + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _common_ngrams(documents: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Common n-grams, sorted, and the rank of each by frequency.

    What is common overall is common in some part of the rows, so each part
    names its common ones and the sums over the parts decide."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
        keep = counts > 2
        return pa.record_batch({"gram": grams[keep].view(np.int64), "n": counts[keep].astype(np.int64)})

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for rows in row_slices(batches):
            for grams in ngram_sets(rows.column(0).to_pylist(), n):
                part.append(grams)
                size += len(grams)
                if size > COUNTED:
                    yield counted(part)
                    part, size = [], 0
        yield counted(part)

    sums = documents.select("text").mapInArrow(common, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = sums.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "gram").limit(MOST_COMMON).select("gram").toPandas()
    grams = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], order


def _first_ngrams(grams: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """The part of a sorted set that a similar set must share an n-gram with,
    in the order of all n-grams, and the place of its last one in that order."""
    if not len(grams):
        return grams, 0
    size = len(grams)
    count = size - (percent * size + 99) // 100 + 1
    known, rank = common
    at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
    is_common = known[at] == grams if len(known) else np.zeros(size, bool)
    ranks = rank[at[is_common]] if len(known) else np.zeros(0, np.int64)
    last = np.argsort(-ranks)
    first = np.concatenate([grams[~is_common], grams[is_common][last]])[:count]
    n_common = count - (size - len(ranks))
    return first, (1 << 62) + MOST_COMMON - int(ranks[last[n_common - 1]]) if n_common > 0 else int(first[-1]) >> 2


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS parts of all n-grams, whether the set has an odd number of them."""
    counts = np.bincount((grams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _rows(documents: DataFrame, common: tuple[np.ndarray, np.ndarray], n: int, percent: int) -> DataFrame:
    """One row per document: a row number, the size, digest and parity of its set, its first n-grams and where they
    end."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in row_slices(batches):
            size, digest, first, ends, parity = [], [], [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)]
            for grams in ngram_sets(part.column(1).to_pylist(), n):
                size.append(len(grams))
                digest.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                part_of_set, end = _first_ngrams(grams, common, percent)
                first.append(part_of_set)
                ends.append(end)
                parity.append(_parity(grams))
            offsets = np.cumsum([len(x) for x in first]).astype(np.int32)
            yield pa.record_batch(
                {
                    "row": np.arange(row, row + len(size)),
                    "doc_id": part.column(0),
                    "size": np.array(size, np.int64),
                    "digest": pa.array(digest, pa.binary()),
                    "first": pa.ListArray.from_arrays(offsets, np.concatenate(first).view(np.int64)),
                    "end": np.array(ends, np.int64),
                    "parity": pa.ListArray.from_arrays(
                        np.arange(len(size) + 1, dtype=np.int32) * (PARITY_BITS // 64), np.concatenate(parity)
                    ),
                }
            )
            row += len(size)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, size long, digest binary, first array<long>, end long, parity array<long>"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


def _shared_entries(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, place, gram): the first n-grams of each distinct set that another distinct set has among its first.

    Most n-grams are in one set only, so all of them are shuffled once, to be counted where they meet."""
    copies = rows.where("size > 0").select("row").join(groups.select(F.col("node").alias("row")), "row", "left_anti")
    distinct_sets = rows.join(broadcast_if_bounded(copies, NODES_MAX_ROWS), "row", "left_anti")
    entries = distinct_sets.select(F.col("row").alias("node"), F.posexplode("first").alias("place", "gram"))
    n_sets = F.count("*").over(Window.partitionBy("gram"))
    return entries.withColumn("n_sets", n_sets).where("n_sets > 1").drop("n_sets")


def _sets_of(documents: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """(node, grams): the whole sets of the rows in ``nodes``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            grams = [x.tobytes() for x in ngram_sets(part.column(0).to_pylist(), n)]
            digests = [hashlib.blake2b(x, digest_size=16).digest() for x in grams]
            yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "grams": pa.array(grams, pa.binary())})

    named, nameless = nodes.where("doc_id IS NOT NULL"), nodes.where("doc_id IS NULL")
    wanted = documents.select("doc_id", "text").join(named.select("doc_id").distinct(), "doc_id", "left_semi")
    found = wanted.select("text").mapInArrow(sets, "digest binary, grams binary")
    # A null id leads to no row, so all texts without one are read; of equal sets one stays.
    others = documents.where("doc_id IS NULL").select("text").mapInArrow(sets, "digest binary, grams binary")
    others = others.dropDuplicates(["digest"]).join(nameless.select("node", "digest"), "digest")
    return found.join(named.select("node", "digest"), "digest").union(others).select("node", "grams")


def _not_ruled_out(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose parities differ in no more bits than similar sets can differ in n-grams."""
    side = lambda x: rows.select(F.col("row").alias(x), F.col("size").alias(f"size_{x}"), F.col("parity").alias(f"parity_{x}"))
    bits = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sets are large, so only those that a side needs are shuffled.
    side = lambda x: sets.select(F.col("node").alias(x), F.col("grams").alias(f"of_{x}")).join(
        broadcast_if_bounded(pairs.select(x).distinct(), NODES_MAX_ROWS, source=pairs), x, "left_semi"
    )
    with_both = pairs.join(side("a"), "a").join(side("b"), "b")
    return with_both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def _sizes_allow(a: str, b: str, percent: int) -> F.Column:
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``n_shingles`` is the number of distinct n-grams of the lower-cased (A-Z)
    words; a text with fewer than ``n`` words has its whole sequence as one,
    and a null or blank text has none and links with nothing.  Documents link
    when the similarity of their sets is at least ``percent`` per cent;
    ``component_id`` is the smallest doc_id that links lead to.  Rows that
    repeat a doc_id are separate documents.  Other columns are ignored.
    """
    first_share = (100 - percent) / 100
    steps = Steps()
    common = _common_ngrams(documents, n)
    rows = steps.written(_rows(documents, common, n, percent), "ngram_rows")
    groups = (
        rows.where("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "row", "doc_id", "size", "end")).alias("of"), F.min("doc_id").alias("smallest"))
        .select("digest", "smallest", F.col("of.row").alias("node"), "of.doc_id", "of.size", "of.end")
    )
    groups = steps.written(groups, "equal_sets")

    entries = steps.written(_shared_entries(rows, groups), "shared_entries")
    counts = steps.written(entries.groupBy("node").agg(F.count("*").alias("n")).join(groups, "node"), "shared_counts")
    sized = counts.select("node", "size", "end", (F.col("n") / F.col("size")).alias("share"))
    # What a row and a similar one can share from an entry on: all that follows in the row (``rest``).  If its
    # first n-grams end before the other's, only those that are entries count among them (``listed``).
    from_last = Window.partitionBy("node").orderBy(F.desc("place"))
    after_first = F.floor((percent * F.col("size") + 99) / 100) - 1
    entries = entries.join(sized, "node").withColumns(
        {"rest": F.col("size") - F.col("place"), "listed": F.row_number().over(from_last) + after_first}
    ).drop("place")
    entries = steps.written(entries, "sized_entries")
    steps.remove("shared_entries")
    hubs = entries.groupBy("gram").agg(F.max(F.struct("share", "node", "size")).alias("hub"))

    # First product: each row with the hub that it shares most with.
    close = (
        entries.join(hubs, "gram")
        .where((F.col("node") != F.col("hub.node")) & _sizes_allow("size", "hub.size", percent))
        .groupBy("node", F.col("hub.node").alias("hub"))
        .agg(F.count("*").alias("overlap"), F.first("size").alias("size"))
        .where(F.col("overlap") >= CLOSE_SHARE * first_share * F.col("size"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.max(F.struct("overlap", "hub")).alias("best"))
        .select("a", F.col("best.hub").alias("b"))
    )
    close = steps.written(_not_ruled_out(close, rows, percent), "close_pairs")
    sets = steps.written(_sets_of(documents, groups.join(_ends(close), "node"), n), "whole_sets")
    links = steps.written(_verified(close, sets, percent), "close_links")
    labels = smallest_reachable(links, "a", "b")

    # Second product: pairs of rows in different components.
    labelled = entries.join(labels, "node", "left").select(
        "gram", "node", "size", "end", "rest", "listed", F.coalesce("label", "node").alias("label")
    )
    enough = lambda overlap, a, b: (100 + percent) * overlap >= percent * (F.col(a) + F.col(b))
    parts = labelled.groupBy("gram").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.min("size").alias("least"))
    useful = labelled.join(parts.where("x < y").select("gram", "least"), "gram").where(enough(F.col("rest"), "size", "least"))
    side = lambda x: useful.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "end", "rest", "listed", "label")])
    listed = F.when(F.col("end_a") < F.col("end_b"), F.col("listed_a")).when(F.col("end_a") > F.col("end_b"), F.col("listed_b"))
    rest = F.least("rest_a", "rest_b", F.coalesce(listed, F.least("listed_a", "listed_b")))
    a, b = side("a"), side("b")
    unlinked = (
        a.join(b, (a["gram"] == b["gram"]) & (F.col("label_a") < F.col("label_b")) & enough(rest, "size_a", "size_b"))
        .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b")
        .agg(F.count("*").alias("overlap"), F.min(rest).alias("rest"))
    )
    # All that the two share before the last n-gram counted is counted too.
    possible = enough(F.col("overlap") + F.col("rest") - 1, "size_a", "size_b")
    pairs = steps.written(_not_ruled_out(unlinked.where(possible), rows, percent), "unlinked_pairs")
    steps.remove("sized_entries")
    missing = steps.written(groups.join(_ends(pairs).join(sets, "node", "left_anti"), "node"), "missing_sets")
    if not missing.isEmpty():
        sets = sets.union(steps.written(_sets_of(documents, missing, n), "more_sets"))
    links = links.union(_verified(pairs, sets, percent))
    labels = smallest_reachable(links, "a", "b")

    linked = groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = linked.groupBy("label").agg(F.min("smallest").alias("component_id"))
    members = linked.select("digest", "label").join(smallest, "label").select("digest", "component_id")
    found = rows.join(members, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    found = written_once(found, "near_duplicates")
    steps.remove()
    return found


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
