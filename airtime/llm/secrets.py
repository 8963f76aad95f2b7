"""Secrets in text, by patterns and by how random a string looks.

Patterns name assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Beyond them, two Markov models of characters, one of
random strings and one of ordinary words, give each longer token a
log-likelihood ratio; a token that is far likelier to be random is a secret
too.  The models are counted from labelled samples.

Everything is made of Spark's own column functions.  Positions count code
points from 0, ends exclusive.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of the fixed patterns, in the order that breaks ties.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Documents that the ordinary words and known secrets of the models come from.
SAMPLE_DOCUMENTS = 2000
#: A token is a secret when it is exp(THRESHOLD) times likelier to be random,
#: and by exp(PER_CHARACTER) for each of its characters.
THRESHOLD, PER_CHARACTER = 25.0, 1.5

#: Pairs' worth of single-character counts that each character's pairs are mixed with.
SMOOTHING = 20

#: Matches that are worked on together in a text.
BLOCK = 256

_SYMBOLS = 96  # printable ASCII, from the space on


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array in pieces of BLOCK items (one empty piece for an empty array),
    so that steps that copy what they have so far copy little."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(items, i + 1, BLOCK))


def _matches(text: Column, pattern: str, kind: int, kept: Column | None = None) -> Column:
    """Structs (start, kind, end, token) of the leftmost matches that do not overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        found.alias("token"),
        (found if kept is None else kept).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,token:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["token"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("token"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["token"].alias("token"))
        )

    # Positions are counted within each block, and blocks are moved to where they begin.
    located = lambda whole: F.transform(
        _blocks(whole), lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)
    )
    before = lambda blocks, i: F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda total, block: total + block["at"])
    placed = lambda blocks: F.flatten(
        F.transform(blocks, lambda block, i: _given(before(blocks, i), lambda at: moved(block["spans"], at)))
    )
    # The last gap has no match after it.
    whole = F.filter(parts, lambda p: p["token"].isNotNull())
    return F.when(text.rlike(pattern), _given(_given(whole, located), placed)).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """What the fixed patterns find in a non-null text, by start, then kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assigned = F.filter(_matches(text, ASSIGN, 0, values), lambda s: F.length(s["token"]) >= 6)
    return F.array_sort(F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from ``samples`` (token, is_random).

    Without samples all pairs are alike.  Null tokens and labels are left out."""
    codes = F.transform(F.split("token", ""), lambda c: F.ascii(c) - 32)
    pairs = F.arrays_zip(codes.alias("a"), F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))).alias("b"))
    counted = (
        samples.where("token IS NOT NULL AND is_random IS NOT NULL")
        .select("is_random", F.explode(pairs).alias("pair"))
        .select("is_random", "pair.a", "pair.b")
        .where(f"a BETWEEN 0 AND {_SYMBOLS - 1} AND b BETWEEN 0 AND {_SYMBOLS - 1}")
        .groupBy("is_random", "a", "b")
        .count()
        .collect()
    )
    pairs_of, before, after = Counter(), Counter(), Counter()
    for row in counted:
        kind, a, b, n = row["is_random"], row["a"], row["b"], row["count"]
        pairs_of[kind, a, b] += n
        before[kind, a] += n
        after[kind, b] += n
        after[kind] += n

    def log_likelihood(is_random: bool, a: int, b: int) -> float:
        """A pair that was seen little follows how common its second character is."""
        common = (after[is_random, b] + 1) / (after[is_random] + _SYMBOLS)
        return math.log((pairs_of[is_random, a, b] + SMOOTHING * common) / (before[is_random, a] + SMOOTHING))

    codes_of = range(_SYMBOLS)
    return [log_likelihood(True, a, b) - log_likelihood(False, a, b) for a in codes_of for b in codes_of]


def randomness(token: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a token of printable ASCII; above 0 it looks random."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char) - 32
        gain = F.when(state["last"] >= 0, F.get(ratios, state["last"] * _SYMBOLS + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["total"] + F.coalesce(gain, F.lit(0.0))).alias("total"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(token, ""), start, step)["total"]


def with_secrets(documents: DataFrame, model: list[float]) -> DataFrame:
    """``documents`` with ``secrets``: structs (start, kind, end, token), by
    start; ``kind`` counts in KINDS.

    Tokens that look random are added unless they touch a pattern's match.  A
    null or empty text has none.  A column already called ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.drop("secrets").withColumn("secrets", F.struct(pattern_spans(text).alias("base"), _matches(text, TOKEN, 3).alias("tokens")))
    base = F.col("secrets.base")
    touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    reach = lambda block: F.struct(F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"), block.alias("spans"))
    random = lambda blocks: F.filter(
        "secrets.tokens",
        lambda t: ~F.exists(blocks, lambda block: touches(block, t) & F.exists(block["spans"], lambda s: touches(s, t)))
        & (randomness(t["token"], model) >= F.greatest(F.lit(THRESHOLD), PER_CHARACTER * F.length(t["token"]))),
    )
    return found.withColumn("secrets", F.array_sort(F.concat(base, _given(F.transform(_blocks(base), reach), random))))


def labelled_tokens(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(token, is_random): what the patterns match in ``sample`` documents,
    chosen by a hash of their id, and the other words of these documents."""
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").where("text IS NOT NULL")
    known = texts.select(F.explode(pattern_spans(F.col("text"))["token"]).alias("token"), F.lit(True).alias("is_random"))
    rest = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    words = texts.select(F.explode(F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("token"), F.lit(False).alias("is_random"))
    return known.union(words)


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each of its spans, sorted by start, replaced by ``mask``."""

    def masked(block: Column, begin: Column, part: Column) -> Column:
        """The part of the text from ``begin`` on, with the spans of one block masked."""

        def step(state: Column, span: Column) -> Column:
            before = F.substring(part, state["at"] - begin + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            hidden = F.when(span["start"] >= state["at"], F.concat(before, F.lit(mask))).otherwise("")
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], hidden).alias("text"))

        start = F.struct(begin.alias("at"), F.lit("").alias("text"))
        return F.aggregate(block, start, step)["text"]

    def joined(blocks: Column) -> Column:
        """A block's part of the text goes from the last end before it to its last start."""
        begins = lambda i: F.coalesce(F.array_max(F.transform(F.slice(blocks, F.lit(1), i), lambda b: F.array_max(b["end"]))), F.lit(0))
        part = lambda begin, block: F.substring(text, begin + 1, F.greatest(F.array_max(block["start"]) - begin, F.lit(0)))
        whole = lambda block, i: _given(begins(i), lambda begin: _given(part(begin, block), lambda p: masked(block, begin, p)))
        rest = F.substring(text, begins(F.size(blocks)) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, whole), ""), rest)

    return F.when(F.size(spans) > 0, _given(_blocks(spans), joined)).otherwise(text)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number of matches of each pattern, a digest of
    them, and all secrets with their positions."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, train(labelled_tokens(documents))).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(described(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        described(F.col("secrets")).alias("spans"),
    )
