"""Benchmark items leaked into training text, found by ranked retrieval.

The test items form an inverted index with BM25 weights.  Every passage of
every document is a query, and every item that scores above a threshold is
retrieved: each item's weights are divided by its own threshold, so that a
score of 1 means "retrieve".  Most passages never get that far:

* each term has the largest weight that it gives to any item; if those of a
  passage add up to less than 1, no item can be reached;
* items lie in blocks, and each term has a largest weight for each block; only
  blocks whose sum reaches 1 are scored item by item.

Neither test loses an item.  A retrieved item counts as leaked when the
passage also holds most of the word n-grams of both its question and its
answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.text_blocks import IS_SPACE, Words, blocks, mixed

#: Share of an item's own score that a passage must reach to retrieve it.
RETRIEVE = 0.5
#: Share of the n-grams of question and answer that a leaked item has in the passage.
OVERLAP = 0.8
#: Words in an n-gram of the overlap test.
NGRAM = 3
#: Items in one index, and in one of its blocks.  More items make more indexes.
INDEX_ITEMS, BLOCK_ITEMS = 500, 8
#: Items that may be sent to every executor.
MOST_ITEMS = 200_000

BREAKS = IS_SPACE.copy()
BREAKS[[x for x in range(128) if not chr(x).isalnum()]] = True

LEAK = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def _grams(hashes: np.ndarray) -> np.ndarray:
    n = min(NGRAM, len(hashes))
    grams = hashes[: len(hashes) - n + 1].copy() if n else hashes
    for k in range(1, n):
        grams = mixed(grams * np.uint64(31) + hashes[k : k + len(grams)])
    return grams


@dataclass
class ItemIndex:
    """BM25 weights of up to INDEX_ITEMS items, as (term, item) and (term, block) tables."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    block_most: np.ndarray
    most: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_indexes(items: list[tuple[int, str, str]], k1: float = 1.2, b: float = 0.75) -> tuple[list[ItemIndex], int]:
    """Indexes over (item_id, question, answer) and the length of the longest
    item in words.  Items without a word are left out."""
    split = []
    for item_id, question, answer in items:
        words = Words([question.encode(), answer.encode()], breaks=BREAKS)
        if len(words.hashes):
            split.append((item_id, words.hashes[: words.firsts[1]], words.hashes[words.firsts[1] :]))
    if not split:
        return [], 1
    whole = [np.concatenate([q, a]) for _, q, a in split]
    lengths = np.array([len(x) for x in whole])
    all_terms, frequency = np.unique(np.concatenate([np.unique(x) for x in whole]), return_counts=True)
    rarity = np.log1p((len(split) - frequency + 0.5) / (frequency + 0.5))
    indexes = []
    for at in range(0, len(split), INDEX_ITEMS):
        part = range(at, min(at + INDEX_ITEMS, len(split)))
        terms = np.unique(np.concatenate([whole[i] for i in part]))
        weights = np.zeros((len(terms) + 1, len(part)), np.float32)
        for column, i in enumerate(part):
            own, count = np.unique(whole[i], return_counts=True)
            norm = k1 * (1 - b + b * lengths[i] / lengths.mean())
            score = rarity[np.searchsorted(all_terms, own)] * count * (k1 + 1) / (count + norm)
            weights[np.searchsorted(terms, own), column] = score / (RETRIEVE * score.sum())
        block_most = np.maximum.reduceat(weights, np.arange(0, len(part), BLOCK_ITEMS), axis=1)
        indexes.append(
            ItemIndex(
                np.array([split[i][0] for i in part]),
                terms,
                weights,
                block_most,
                weights.max(axis=1),
                [split[i][1] for i in part],
                [split[i][2] for i in part],
            )
        )
    return indexes, int(lengths.max())


def _retrieved(index: ItemIndex, term: np.ndarray) -> list[tuple[int, float]]:
    """(position, score) of every item that a passage of these terms reaches."""
    term = np.unique(term)
    found = []
    for block in np.flatnonzero(index.block_most[term].sum(axis=0) >= 1 - 1e-4):
        first = block * BLOCK_ITEMS
        scores = index.weights[term, first : first + BLOCK_ITEMS].sum(axis=0)
        found += [(first + int(i), float(scores[i])) for i in np.flatnonzero(scores >= 1 - 1e-4)]
    return found


def _overlap(part: np.ndarray, words: np.ndarray) -> float:
    """Share of the distinct n-grams of ``part`` that are in ``words``; 1 if it has none."""
    wanted = np.unique(_grams(part))
    n = min(NGRAM, len(part))
    there = words[: max(0, len(words) - n + 1)].copy()
    for k in range(1, n):
        there = mixed(there * np.uint64(31) + words[k : k + len(there)])
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


def leaks_of(texts: list[str | None], indexes: list[ItemIndex], longest: int) -> list[list[tuple]]:
    """For each text the leaked items: (item_id, score, question overlap, answer overlap)."""
    result: list[list[tuple]] = []
    for block in blocks(texts):
        words = Words(block, breaks=BREAKS)
        h = words.hashes
        found: list[dict] = [{} for _ in block]
        # Passages are twice as long as the longest item and begin half a passage apart.
        sizes = np.diff(words.firsts)
        steps = np.maximum(1, -(-(sizes - longest) // longest))
        text = np.repeat(np.arange(len(block)), steps)
        start = words.firsts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * longest
        end = np.minimum(start + 2 * longest, words.firsts[text + 1])
        for index in indexes if len(h) else []:
            at = np.minimum(np.searchsorted(index.terms, h), len(index.terms) - 1)
            term = np.where(index.terms[at] == h, at, len(index.terms))
            sums = np.concatenate([[0], np.cumsum(index.most[term], dtype=np.float64)])
            for k in np.flatnonzero(sums[end] - sums[start] >= 1 - 1e-4):
                passage = slice(start[k], end[k])
                for i, score in _retrieved(index, term[passage]):
                    item = int(index.items[i])
                    question = _overlap(index.questions[i], h[passage])
                    answer = _overlap(index.answers[i], h[passage]) if question >= OVERLAP else 0.0
                    if answer >= OVERLAP:
                        row = (item, score * RETRIEVE, question, answer)
                        found[text[k]][item] = max(found[text[k]].get(item, row), row)
        result += [sorted(x.values()) for x in found]
    return result


def with_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` with ``leaked_items``: the benchmark items that each text holds.

    ``items`` has ``item_id``, ``question`` and ``answer``; null parts are
    empty, and items without an id or a word are left out.  A null or empty
    text has no leaks.  A column already called ``leaked_items`` is replaced.
    """
    known = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"), F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))
    )
    if (count := known.count()) > MOST_ITEMS:
        raise ValueError(f"{count} items; pass at most {MOST_ITEMS} at a time")
    sent = documents.sparkSession.sparkContext.broadcast(build_indexes([tuple(x) for x in known.collect()]))

    @F.pandas_udf(LEAK)
    def leaked(texts: pd.Series) -> pd.Series:
        names = ["item_id", "score", "question_overlap", "answer_overlap"]
        return pd.Series([[dict(zip(names, x)) for x in found] for found in leaks_of(texts.tolist(), *sent.value)])

    return documents.drop("leaked_items").withColumn("leaked_items", leaked("text"))


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items whose last sentence is the answer and all before it the question;
    an item of one sentence has no answer."""
    text = F.trim(F.coalesce("text", F.lit("")))
    last = F.regexp_extract(text, r"(?s)^.*[.?!]\s+(\S.*)$", 1)
    return benchmark.select("item_id", text.substr(F.lit(1), F.length(text) - F.length(last)).alias("question"), last.alias("answer"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each benchmark item found in each document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    items = question_and_answer(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return with_leaks(documents, items).select("doc_id", F.inline("leaked_items"))
