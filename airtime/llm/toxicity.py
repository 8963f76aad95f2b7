"""Toxic documents, also where words are disguised.

Writers hide words with digits for letters, spaces between letters or letters
said over and over.  Such a token is a noisy copy of a word: a lattice holds
what each character may stand for, and Viterbi decoding finds the likeliest
reading under a character language model of the whole corpus.  Tokens without
a disguise have one reading, themselves.

Restored words and plain ones are then scored alike: from labelled documents
each word and word beginning gets the probability that a text with it is
toxic, and a text has that of its worst word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.decontamination import BREAKS
from airtime.llm.line_quality import fold
from airtime.llm.ngram_jaccard import ngram_sets
from airtime.llm.text_blocks import FOLDED_CODES, Words, blocks, inverse_powers, mixed, powers
from airtime.plans.workspace import ensure_checkpoint_dir

#: What characters may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Labelled documents that word scores are learned from, at most.
SAMPLE_DOCUMENTS = 50_000
#: Lengths in bytes of the word beginnings that are scored beside whole words.
BEGINNINGS = (4, 5, 6)
#: Documents of the base rate that each word's counts are mixed with, and the
#: probability from which a word counts as a sign.
PRIOR_DOCUMENTS, LEAST_SIGN = 3.0, 0.4
#: A sign's toxic documents must be exp(EVIDENCE) times likelier than by the base rate.
EVIDENCE = 9.2
#: Symbols that may be punctuation around a word, and one character over and over.
OUTER, TRIPLE, LONG_RUN = "!|+$@", re.compile(r"(.)\1\1", re.I), re.compile(r"(.)\1{3,}", re.I)
#: Longest word looked for among letters without breaks, and how much less likely
#: than the best division one with it may be.
LONGEST_WORD, DOUBT = 40, 8.0
#: Tokens of up to so many characters are likely to come again; their readings are kept.
COMMON_LENGTH = 60

# Letters are 1 to 26, everything else is 0.
_CODE = np.zeros(256, np.int64)
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
_IS_LETTER = _CODE > 0
_IS_LEET = np.zeros(256, bool)
_IS_LEET[[ord(c) for c in LEET]] = True


def letter_triples(documents: DataFrame) -> np.ndarray:
    """Logarithm of P(third letter | two before), 27 x 27 x 27, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0).to_pylist()):
                code = _CODE[np.frombuffer(b"  ".join([b"", *block, b""]), np.uint8)]
                total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        at = np.flatnonzero(total)
        yield pa.record_batch({"triple": at, "n": total[at]})

    counted = documents.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(27**3, 0.1)
    counts[counted["triple"].to_numpy(np.int64)] += counted["n"].to_numpy(float)
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def decoded(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a token of letters and LEET characters.

    A letter that is said three times or more stands for itself once or twice."""
    runs: list[list] = []
    for char in token.lower():
        if runs and runs[-1][0] == char:
            runs[-1][1] += 1
        else:
            runs.append([char, 1])
    # A path is (path before, reading), so that long tokens take time in proportion.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for char, times in runs:
        readings = [r * k for r in LEET.get(char, char) for k in ((1, 2) if times > 2 else (times,))]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for reading in readings:
                x, y, gain = a, b, score
                for letter in reading:
                    z = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    gain += model[x, y, z]
                    x, y = y, z
                if (x, y) not in after or gain > after[x, y][0]:
                    after[x, y] = (gain, (path, reading))
        best = after
    path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])[1]
    word = []
    while path:
        path, reading = path
        word.append(reading)
    return "".join(reversed(word))


def separated(letters: str, model: np.ndarray) -> str:
    """The words that letters without breaks may be made of, with spaces between.

    A word counts when the likeliest division with it is at most DOUBT less
    likely, as a logarithm, than the likeliest of all; words may overlap."""
    code = np.array([0, 0, *(ord(x) - 96 if "a" <= x <= "z" else 0 for x in letters)])
    n = len(letters)
    inner = np.concatenate([[0.0], np.cumsum(model[code[:-2], code[1:-1], code[2:]])])
    # A word's first two letters follow a break; what they would be within a word is taken out.
    second = np.append(model[0, code[2:-1], code[3:]] - (inner[2:] - inner[1:-1]), 0.0)
    first = model[code[1:-1], 0, code[2:]]
    close, close_one = model[code[1:-1], code[2:], 0], model[0, code[2:], 0]

    def words(end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where words that end at ``end`` may begin, and how likely each is."""
        begin = np.arange(max(0, end - LONGEST_WORD), end)
        chance = first[begin] + second[begin] + inner[end] - inner[begin + 1] + close[end - 1]
        chance[-1] = first[end - 1] + close_one[end - 1]
        return begin, chance

    ahead, behind = np.zeros(n + 1), np.full(n + 1, -np.inf)
    for end in range(1, n + 1):
        begin, chance = words(end)
        ahead[end] = (ahead[begin] + chance).max()
    behind[n] = 0.0
    found = []
    for end in range(n, 0, -1):
        begin, chance = words(end)
        behind[begin] = np.maximum(behind[begin], chance + behind[end])
        likely = begin[ahead[begin] + chance + behind[end] >= ahead[n] - DOUBT]
        found += [letters[x:end] for x in likely.tolist()]
    return " ".join(found)


def _variants(token: str) -> set[str]:
    """A token with and without the symbols around it, each of which may be a
    letter or punctuation, where that leaves a disguise."""
    token = LONG_RUN.sub(r"\1\1\1", token)
    before, behind = len(token) - len(token.lstrip(OUTER)), len(token) - len(token.rstrip(OUTER))
    firsts = {0, *range(max(0, before - 3), before + 1)}
    lasts = {0, *range(max(0, behind - 3), behind + 1)}
    found = {token[first : len(token) - last] for first in firsts for last in lasts}
    return {x for x in found if len(x) > 1 and (not x.isalpha() or TRIPLE.search(x))}


def disguised(data: np.ndarray, text_starts: np.ndarray) -> list[tuple[int, str, bool]]:
    """(position, token, whether it may be several words) of each disguised token in a block of texts."""
    letter, leet = _IS_LETTER[data], _IS_LEET[data]
    found = []
    if len(data) < 2:
        return found
    # Letters together with characters that stand for some, or a letter three times in a row.
    same = data | 32
    again = np.flatnonzero(letter[2:] & (same[2:] == same[1:-1]) & (same[1:-1] == same[:-2])) + 1
    inside = letter | leet
    borders = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    begins, ends = borders[::2], borders[1::2]
    letters = np.concatenate([[0], np.cumsum(letter)])
    letters = letters[ends] - letters[begins]
    chosen = (letters > 0) & (letters < ends - begins)
    chosen[np.searchsorted(begins, again, "right") - 1] = True
    for begin, end in zip(begins[chosen].tolist(), ends[chosen].tolist()):
        found += [(begin, token, False) for token in _variants(data[begin:end].tobytes().decode())]
    # Single letters with one other character between each.
    alone = inside & (data < 128)
    alone[1:] &= ~inside[:-1] & (data[:-1] < 128)
    alone[:-1] &= ~inside[1:] & (data[1:] < 128)
    pairs = alone[:-2] & alone[2:] & (data[1:-1] != 10)
    borders = text_starts[1:-1] - 2
    pairs[borders[(borders >= 0) & (borders < len(pairs))]] = False
    for parity in (0, 1):
        line = np.flatnonzero(np.diff(np.concatenate([[False], pairs[parity::2], [False]]).astype(np.int8)))
        for begin, end in zip(line[::2], line[1::2]):
            if end - begin >= 2:
                at = parity + 2 * begin
                token = LONG_RUN.sub(r"\1\1\1", data[at : at + 2 * (end - begin) + 1 : 2].tobytes().decode())
                found += [(int(at), token, False), (int(at), token, True)]
                if token[0] in "aAiI":  # may be a word of its own before the spaced one
                    found.append((int(at), token[1:], False))
    return found


def _signs(words: Words) -> np.ndarray:
    """Hashes of every word (row 0) and its beginnings; shorter words repeat themselves."""
    if not len(words.hashes):
        return np.zeros((1 + len(BEGINNINGS), 0), np.uint64)
    terms = np.where(BREAKS[words.data], np.uint64(0), FOLDED_CODES[words.data]) * powers(len(words.data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    breaks = np.concatenate([np.flatnonzero(BREAKS[words.data]), [len(words.data)]])
    ends = breaks[np.searchsorted(breaks, words.starts)]
    rows = [words.hashes]
    for n in BEGINNINGS:
        cut = np.minimum(words.starts + n, ends)
        begun = mixed((sums[cut] - sums[words.starts]) * inverse_powers(len(words.data))[words.starts] + np.uint64(n))
        rows.append(np.where(ends - words.starts > n, begun, words.hashes))
    return np.stack(rows)


def _families(documents: DataFrame) -> DataFrame:
    """(doc_id, family): most copies of a text, near ones too, share the
    smallest hash of their three-word runs."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            family = [int(grams[0] >> np.uint64(1)) if len(grams) else 0 for grams in ngram_sets(batch.column(1).to_pylist(), 3)]
            yield pa.record_batch({"doc_id": batch.column(0), "family": pa.array(family, pa.int64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(smallest, f"doc_id {kind}, family long")


@dataclass
class ToxicWords:
    """``letters`` is the language model, ``signs`` the sorted hashes of words
    and beginnings with their ``chances``, ``base`` the score without any."""

    letters: np.ndarray
    signs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = 0.0

    def signs_of(self, texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
        """For each block of texts: the block, and the signs with the text that each is in."""

        def decode(token: str, several: bool) -> bytes:
            word = decoded(token, self.letters)
            return (separated(word, self.letters) if several else word).encode()

        kept = lru_cache(maxsize=100_000)(decode)
        for block in blocks(texts):
            words = Words(block, breaks=BREAKS)
            signs = _signs(words)
            text = np.repeat(np.arange(len(block)), np.diff(words.firsts))
            tokens = disguised(words.data, words.text_starts)
            hidden = [(at, (kept if len(token) <= COMMON_LENGTH else decode)(token, several)) for at, token, several in tokens if token]
            if hidden:
                restored = Words([word for _, word in hidden], breaks=BREAKS)
                of = np.searchsorted(words.text_starts, [at for at, _ in hidden], "right") - 1
                signs = np.concatenate([signs, _signs(restored)], axis=1)
                text = np.concatenate([text, np.repeat(of, np.diff(restored.firsts))])
            yield block, signs, text

    def scores(self, texts: list[str | None]) -> np.ndarray:
        result = [np.zeros(0)]
        for block, signs, text in self.signs_of(texts):
            score = np.full(len(block), self.base)
            if len(self.signs):
                for row in signs:
                    at = np.minimum(np.searchsorted(self.signs, row), len(self.signs) - 1)
                    hit = self.signs[at] == row
                    np.maximum.at(score, text[hit], self.chances[at[hit]])
            result.append(score)
        return np.concatenate(result)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicWords:
    """Word scores from ``labels`` (doc_id, label 0 or 1), and a language model of all ``documents``.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id.  Null ids and labels are left out; without toxic examples no word is a sign."""
    ensure_checkpoint_dir(documents.sparkSession)
    model = ToxicWords(letter_triples(documents))
    chosen = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .checkpoint()
    )
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            first = 0
            for block, signs, text in sent.value.signs_of(batch.column(0).to_pylist()):
                label = toxic[first : first + len(block)]
                first += len(block)
                pairs = np.unique(np.stack([signs.ravel(), np.tile(text, len(signs)).astype(np.uint64)]), axis=1)
                sign, which = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(which, label[pairs[1].astype(np.int64)], len(sign)).astype(np.int64)
                yield pa.record_batch({"sign": sign.view(np.int64), "n": np.bincount(which), "toxic": bad})

    # Of copies only one counts, or else every rare word of a copied text would be a sign.
    families = _families(documents.join(F.broadcast(chosen), "doc_id", "left_semi"))
    single = families.groupBy("family").agg(F.min("doc_id").alias("doc_id"))
    chosen = chosen.join(single, "doc_id", "left_semi").checkpoint()
    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rate = chosen.agg(F.avg("label")).first()[0] or 0.0
    chance = (F.col("toxic") + rate * PRIOR_DOCUMENTS) / (F.col("n") + PRIOR_DOCUMENTS)
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / max(rate, 1e-9))
    found = (
        joined.mapInArrow(count, "sign long, n long, toxic long")
        .groupBy("sign")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where("toxic > 1")
        .where(evidence >= EVIDENCE)
        .select("sign", chance.alias("chance"))
        .where(F.col("chance") >= LEAST_SIGN)
        .toPandas()
    )
    signs = found["sign"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(signs)
    return ToxicWords(model.letters, signs[order], found["chance"].to_numpy(float)[order], min(rate, LEAST_SIGN) / 2)


def scored(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1.  A null or empty text has
    the score of a text without any sign; a column of that name is replaced."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(texts.tolist()))

    return documents.drop("toxicity").withColumn("toxicity", score("text"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from two of three folds of
    the labelled ones; documents of the third fold are marked ``held_out``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train(documents, labels.where(fold("doc_id", 3) != 1))
    return scored(documents, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
