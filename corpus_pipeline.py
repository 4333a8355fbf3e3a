"""Turn raw documents into training tokens: five stages, each over all that the one before kept.

Every stage takes (spark, docs, sf_dir). Its result is written as Parquet and
read again as the next stage's documents; all but the last return the columns of
the documents they get, also columns that are not known here, whatever their names.
Empty tables give empty tables. What a stage does with NULLs, it says itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.llm.mixing import take_mix
from borrowscope.llm.pieces import default_vocabulary, encode_documents, load_vocabulary
from borrowscope.llm.quality import score_quality, train_quality_model
from borrowscope.llm.shingles import near_duplicate_groups
from borrowscope.llm.substrings import remove_repeated_passages
from borrowscope.session import materialise, scratch_path
from borrowscope.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
KNOWN = ("doc_id", "text", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Let all columns but the known ones pass through a stage under numbers, so that none clashes with its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = docs.columns
        return stage(spark, docs.toDF(*(n if n in KNOWN else f"other {i}" for i, n in enumerate(names))), sf_dir).toDF(*names)
    return run


def with_lengths(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` anew, if there is such a column, after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labelled ones, rejects. A NULL text counts as empty."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*(f"`{c}`" for c in docs.columns))


@keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest doc_id.

    Rows that share a doc_id are one document, as are rows without doc_id that share a text.
    A row without doc_id stays only if no row of its group has one.
    """
    # Rows without doc_id get one from their text, above all others.
    made_up = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    keyed = docs.withColumn("document_key", F.coalesce(F.col("doc_id").cast("long"), made_up))
    groups = near_duplicate_groups(spark, keyed.select(F.col("document_key").alias("doc_id"), "text"))
    marks = groups.groupBy(F.col("doc_id").alias("document_key")).agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("gone"), F.count("*").alias("n")).where("gone or n > 1")
    marked = keyed.join(materialise(spark, marks, "document-marks"), "document_key", "left")
    repeated = marked.where("n > 1 and not gone").dropDuplicates(["document_key"])
    return marked.where("n is null").union(repeated).select(*(f"`{c}`" for c in docs.columns))


@keeps_columns
def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long passages that an earlier document holds; documents of which nothing is left go.

    Rows without doc_id or text stay as they are.
    """
    cleaned = remove_repeated_passages(spark, docs).where(r"removed_words = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return with_lengths(cleaned).drop("removed_words", "source_ids")


@keeps_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources have their target shares of words, in mixed order.

    Rows without source are a source of their own; those without words go.
    """
    return with_lengths(take_mix(spark, docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; none for a NULL text."""
    return encode_documents(docs.select("doc_id", "source", "text"), load_vocabulary(default_vocabulary())).select("doc_id", "source", "n_tokens", "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", remove_repeats),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
