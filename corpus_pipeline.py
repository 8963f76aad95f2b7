"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir): the documents that the stage before
it kept, and the folder of the other tables.  ``run`` writes what a stage
returns as Parquet and gives the next one the stored rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import decontamination, line_quality, ngram_jaccard, packing, secrets
from airtime.plans.workspace import written_once


def _whole(docs: DataFrame) -> DataFrame:
    """The columns that operators work on, and the whole document beside them,
    so that no column is lost to one that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("_document"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the line model scores below 0.3.

    A null or empty text is judged as one empty line.  Repeated rows are judged
    alike, and so are rows whose id is null."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = line_quality.train(docs, labels)
    return line_quality.scored(_whole(docs), model).where("quality_score >= 0.3").select("_document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Ids may be null or repeated, so a document is known by its id and text; of
    rows equal in both, one stays.  Null and blank texts are no duplicates of
    each other."""
    key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.unhex(F.md5("text")).alias("digest"))
    keyed = _whole(docs).withColumn("_key", key)
    groups = ngram_jaccard.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item.

    Null and empty texts hold none and stay, as do repeated rows."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.with_leaks(_whole(docs), items).where("size(leaked_items) = 0").select("_document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays.

    ``n_chars``, where there is such a column, counts the new text.  Null texts
    stay null."""
    model = secrets.train(secrets.labelled_tokens(docs))
    found = secrets.with_secrets(_whole(docs), model)
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    document = F.col("_document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(document.alias("_document")).select("_document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents' tokens into sequences of 2048.

    A null or empty text is its end token alone; repeated rows are packed each."""
    return packing.packed(docs, packing.default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, sf_dir), name)
    return docs
