"""Rule-based cleaning, lines first: bad lines go, then documents that lose too much.

A line fails when it is navigation (a separator between many short parts),
an entry or heading (short, without the punctuation of a sentence at its end),
boilerplate (a licence, cookie or copyright notice), mostly symbols or
punctuation, shouted, a repeat of an earlier line, or one word over and over.
A document is rejected when the fixed limits on words and repetition fail, or
when its failing lines hold too much of its text.

Everything is made of Spark's own column functions and stays within a row, so
nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Limits on whole documents: words, and per cent of words in repeated 3-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A document that loses more than this share of its characters is rejected.
MOST_LOST = 0.5

#: Separators between the parts of a menu, how many make one, and the longest mean part.
SEPARATOR, LEAST_SEPARATORS, LONGEST_PART = r"[|»>•·]", 3, 40
#: A line of fewer characters must end like a sentence or a part of one; longer
#: ones may be wrapped text.
SHORT_LINE = 50
#: What such a line ends with, and what may follow that.
SENTENCE_ENDS, CLOSING = ".!?…,;。！？｡，；।॥؟؛۔։።", " \t\r\v\f\u00a0\u3000\"'”’“‘»«›‹)]}*_」』）】"
#: Marks of punctuation that any line may have; with more, letters and digits must be as many.
FREE_MARKS = 3
#: Phrases of notices, in lower case.
BOILERPLATE = [
    "all rights reserved",
    "terms of service",
    "terms of use",
    "privacy policy",
    "accept cookies",
    "accept all cookies",
    "licensed under",
    "licenced under",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "click here to",
]
#: Other notices of a licence, in lower case; "released under" alone can be said of anything.
LICENCE = (
    r"\b(?:released|distributed|published|provided|available|shared) under\b.{0,80}?"
    r"\b(?:licen[cs]es?\b|cc0|cc[ -]by|creative commons|public domain|[al]?gpl|bsd|mit\b|apache|mozilla|mpl)"
)
#: The same word five times in a row.
STUTTER = r"(?<!\S)(\S+)(?:\s+\1){4}(?!\S)"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that the text has twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    none = F.lit(0).cast("long")

    def count(h: Column) -> Column:
        size = F.size(h)
        windows = F.zip_with(
            F.zip_with(F.slice(h, 1, size - 2), F.slice(h, 2, size - 2), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
            F.slice(h, 3, size - 2),
            lambda ab, c: F.xxhash64(ab["a"], ab["b"], c),
        )
        return _let(windows, covered)

    def covered(windows: Column) -> Column:
        """Sorted by window, equal ones are neighbours; their places, sorted, give the words."""
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def places(p: Column) -> Column:
            same = F.filter(
                F.transform(
                    p,
                    lambda x, k: F.when(
                        (x["w"] == F.get(p, k - 1)["w"]) | (x["w"] == F.get(p, k + 1)["w"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            )
            return F.aggregate(
                F.array_sort(same),
                F.struct(F.lit(0).alias("end"), none.alias("n")),
                lambda s, i: F.struct(
                    (i + 3).alias("end"), (s["n"] + 3 - F.greatest(s["end"] - i, F.lit(0))).cast("long").alias("n")
                ),
                lambda s: s["n"],
            )

        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, none).otherwise(_let(placed, places))

    return F.when(F.size(words) < 4, none).otherwise(_let(hashes, count))


def _failed_lines(lines: Column) -> Column:
    """Each line with whether it fails on its own."""

    def fails(line: Column) -> Column:
        size, separators = F.length(line), F.regexp_count(line, F.lit(SEPARATOR))
        marks = F.regexp_count(line, F.lit(r"\p{P}"))
        last = F.right(F.rtrim(line, F.lit(CLOSING)), F.lit(1))
        return (
            ((size < SHORT_LINE) & ((last == "") | ~F.lit(SENTENCE_ENDS).contains(last)))
            | ((marks > FREE_MARKS) & (marks > F.regexp_count(line, F.lit(r"[\p{L}\p{N}]"))))
            | ((separators >= LEAST_SEPARATORS) & (size <= LONGEST_PART * separators))
            | (10 * F.regexp_count(line, F.lit(SYMBOL)) > size)
            | ((size > 20) & (F.upper(line) == line) & (F.lower(line) != line))
            | line.rlike(STUTTER)
            | _let(F.lower(line), lambda low: reduce(or_, [low.contains(phrase) for phrase in BOILERPLATE], low.rlike(LICENCE)))
        )

    return F.transform(lines, lambda line: F.struct(line.alias("line"), fails(line).alias("fails")))


def cleaned(documents: DataFrame) -> DataFrame:
    """``documents`` with their clean text and what the rules measured.

    ``clean_text`` has the lines that pass; ``lost_chars`` is the text in the
    others, repeats of earlier lines included.  A null text counts as
    empty and is rejected for having too few words.  Columns of the same names
    are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost_chars", "kept"]
    text = F.coalesce("text", F.lit(""))
    count = lambda c: F.size(c).cast("long")
    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    parts = documents.drop(*new, "_rules").withColumn(
        "_rules",
        _let(
            F.struct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), worded.alias("lines")),
            lambda p: F.struct(
                count(p["words"]).alias("n_words"),
                F.length(F.array_join(p["words"], "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                (F.size(p["lines"]) - F.size(F.array_distinct(p["lines"]))).cast("long").alias("n_dup_lines"),
                repeated_words(p["words"]).alias("n_repeat_words"),
                F.length(F.array_join(p["lines"], "")).alias("chars"),
                _failed_lines(F.array_distinct(p["lines"])).alias("lines"),
            ),
        ),
    )
    r = F.col("_rules")
    failed = (r["n_words"] < LEAST_WORDS) | (100 * r["n_repeat_words"] > MOST_REPEATED * r["n_words"])
    passing = F.transform(F.filter(r["lines"], lambda x: ~x["fails"]), lambda x: x["line"])
    measured = parts.withColumns({name: r[name] for name in new[:5]} | {"base_failed": failed, "clean_text": F.array_join(passing, "\n")})
    return (
        measured.withColumn("lost_chars", r["chars"] - F.length(F.regexp_replace("clean_text", "\n", "")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MOST_LOST * r["chars"]))
        .drop("_rules")
    )


def cleaning_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """What the rules measured in every document, and whether it is kept."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return cleaned(documents).drop("text", "clean_text")
