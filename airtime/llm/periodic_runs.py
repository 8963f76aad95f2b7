"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period q is a stretch whose words q apart are equal.  They are
found by block convolution:

* At each dyadic scale the words are cut into blocks of equal length.  A run
  is at least twice as long as its period, so its first part holds a whole
  block of some scale, and that block occurs again one period later.
* The squared differences between a block and every place of the window after
  it come from one convolution, done exactly with a number-theoretic
  transform.  A sum of zero is an occurrence.  Only blocks whose words all
  occur again in the window are transformed.
* The distance to an occurrence is a possible period; it is extended to both
  sides word by word.

Blocks inside a run whose period is already known can only tell multiples of
that period and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.text_blocks import EXACT_CODES, Words, blocks, row_slices

#: 15 * 2**27 + 1, a prime whose residues have roots of unity for transforms of up to 2**27 numbers.
PRIME, GENERATOR = 2013265921, 31
#: Numbers that are transformed together, unless one window is longer.
TRANSFORMED = 1 << 18

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@lru_cache(maxsize=64)
def _root_powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    found = np.ones(1, np.uint64)
    while len(found) < half:
        found = np.concatenate([found, found * np.uint64(pow(root, len(found), PRIME)) % np.uint64(PRIME)])
    return found


def _transformed(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, with its numbers in bit-reversed order."""
    p, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) * _root_powers(half, False) % p], axis=2).reshape(rows.shape)
        half //= 2
    return rows


def _restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transformed``."""
    p, half = np.uint64(PRIME), 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _root_powers(half, True) % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], axis=2).reshape(rows.shape)
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % p


def occurrences(ids: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur ``low`` to
    ``high`` words later: (start, distance) for each occurrence.

    Words are numbers small enough for the sums to stay below the prime, so
    the sums are exact.  In very long texts some words share a number, so an
    occurrence is to be confirmed on the words themselves."""
    width, span = high - low + size, 1 << (high - low + 2 * size - 2).bit_length()
    numbers = np.zeros(len(ids) + high + size, np.uint64)
    numbers[: len(ids)] = ids % (isqrt((PRIME - 1) // (4 * size)) + 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(starts), max(1, TRANSFORMED // span)):
        some = starts[at : at + max(1, TRANSFORMED // span), None]
        block, window = (np.zeros((len(some), span), np.uint64) for _ in range(2))
        block[:, :size] = numbers[some + np.arange(size)[::-1]]
        window[:, :width] = numbers[some + low + np.arange(width)]
        products = _restored(_transformed(block) * _transformed(window) % np.uint64(PRIME))[:, size - 1 : width]
        sums = np.concatenate([np.zeros((len(some), 1), np.uint64), np.cumsum(window[:, :width] ** 2, axis=1)], axis=1)
        squares = np.sum(block**2, axis=1)[:, None] + sums[:, size:] - sums[:, :-size]
        row, distance = np.nonzero(squares == 2 * products)
        found.append((some[row, 0], distance + low))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _equal_words(ids: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, going forwards or backwards."""
    count, size = 0, 64
    while True:
        size = min(size, len(ids) - max(a, b) if step > 0 else min(a, b) + 1)
        if size <= 0:
            return count
        backwards = slice(None, None, step)
        x, y = (ids[i : i + size] if step > 0 else ids[i - size + 1 : i + 1][backwards] for i in (a, b))
        differs = np.flatnonzero(x != y)
        if len(differs):
            return count + int(differs[0])
        count, a, b, size = count + size, a + step * size, b + step * size, size * 4


def runs_in(ids: np.ndarray, ends: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers as (start, end, period).

    ``ends`` says for each place where its text ends; there stands a number
    that occurs nowhere else."""
    n = len(ids)
    found: dict[tuple[int, int], int] = {}
    new: list[tuple[int, int, int]] = []
    covered = np.zeros(n, np.int64)  # how far the known runs at each place reach
    places = np.sort(ids * (2 * n) + np.arange(n))

    def occurs_again(at: np.ndarray, low: int, high: int) -> np.ndarray:
        wanted = ids[at] * (2 * n) + at
        following = np.searchsorted(places, wanted + low)
        return (following < n) & (places[np.minimum(following, n - 1)] <= wanted + high)

    longest = int(np.max(ends - np.arange(n), initial=0))
    size = 2
    while 3 * size - 1 <= longest:
        low, high = 1 if size == 2 else 2 * size - 1, 4 * size - 2
        for start, end, period in new:
            if period <= size:
                covered[start:end] = np.maximum(covered[start:end], end)
        new = [run for run in new if run[2] > size]
        starts = np.arange(0, n - size, size)
        starts = starts[(starts + low + size <= ends[starts]) & (covered[starts] < starts + high + size)]
        for step in [0, *(1 << k for k in range(size.bit_length() - 1)), size - 1]:
            starts = starts[occurs_again(starts + step, low, high)]
        start, distance = occurrences(ids, starts, size, low, high)
        useful = start + distance + size > covered[start]
        seeds = np.sort(distance[useful] * n + start[useful])
        at = 0
        while at < len(seeds):
            period, place = divmod(int(seeds[at]), n)
            last = place + _equal_words(ids, place, place + period, 1)
            first = place - _equal_words(ids, place - 1, place - 1 + period, -1)
            if last - first >= max(period, shortest - period) and (first, last + period) not in found:
                found[first, last + period] = period
                new.append((first, last + period, period))
            at = max(at + 1, int(np.searchsorted(seeds, period * n + last)))
        size *= 2
    return [(start, end, period) for (start, end), period in found.items()]


def text_runs(block: list[bytes], shortest: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs, by start and period."""
    words = Words(block, EXACT_CODES)
    counts = np.diff(words.firsts)
    different, numbers = np.unique(words.hashes, return_inverse=True)
    last = words.firsts[1:] + np.arange(len(block))
    ids = np.zeros(len(numbers) + len(block), np.int64)
    ids[np.arange(len(numbers)) + np.repeat(np.arange(len(block)), counts)] = numbers
    ids[last] = len(different) + np.arange(len(block))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in block]
    for start, end, period in runs_in(ids, np.repeat(last, counts + 1), shortest):
        text = int(np.searchsorted(last, start))
        runs[text].append((start - int(last[text] - counts[text]), end - start, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    words = WORD.findall(text or "")
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return " ".join(words)


def periodic_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents``.

    ``runs`` lists all stretches of at least ``shortest`` words, and at least
    twice their smallest period, that no neighbouring word extends: start
    (word number from 0), length and period in words, by start and period.
    ``collapsed`` is the text with one space between words and only the first
    period of every run left.  Words are what white space (ASCII) separates,
    compared exactly.

    A null, empty or blank text has no runs and collapses to an empty one.
    Null and repeated ids are kept as they are; other columns are ignored.
    """
    if shortest < 5:
        raise ValueError("shortest must be 5 words or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            texts = rows.column(1).to_pylist()
            runs = [found for block in blocks(texts) for found in text_runs(block, shortest)]
            named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            yield pa.record_batch(
                {
                    "doc_id": rows.column(0),
                    "runs": pa.array(named, pa.list_(RUN)),
                    "collapsed": pa.array(map(_collapsed, texts, runs), pa.string()),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(search, schema)


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run (the first of
    equals; nulls without a run), and checksums of all runs and of the
    collapsed text."""
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(order)["run"]
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(documents)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
