"""Jobs over a folder of tables that prepare or inspect language-model training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.llm.alignment import align_tokenizers, default_tokenizers
from borrowscope.llm.fingerprints import fingerprint_edits
from borrowscope.llm.mixing import mix_sources
from borrowscope.llm.pieces import SPACE, decode_documents, default_vocabulary, encode_documents, load_vocabulary
from borrowscope.llm.quality import score_quality, train_quality_model
from borrowscope.llm.sharding import place_on_shards
from borrowscope.llm.shingles import near_duplicate_groups
from borrowscope.llm.simhash import simhash_groups
from borrowscope.llm.substrings import remove_repeated_passages
from borrowscope.llm.vectors import nearest_vectors
from borrowscope.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _remainder(divisor: int) -> Column:
    """A split of documents that does not change when documents are added."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents hold."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(spark, documents)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document by source weights, and where they stand in it."""
    _, taken = mix_sources(spark, read_table(spark, sf_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 75 per cent."""
    return near_duplicate_groups(spark, read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, and the one it would have with one more shard."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source", "n_chars")
    spread = [F.col("source"), F.col("n_chars")]
    placed = place_on_shards(spark, documents, "doc_id", SHARDS, spread)
    grown = place_on_shards(spark, placed.withColumnRenamed("shard", "now"), "doc_id", [*SHARDS, f"shard-{len(SHARDS):03d}"], spread)
    return grown.select("doc_id", "source", "n_chars", "slot", F.col("now").alias("shard"), F.col("shard").alias("shard_if_grown"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, sf_dir, "labels"), _remainder(3) != 1)
    score = F.col("quality_score")
    return score_quality(documents, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and its form with a replaced last quarter, and compare them."""
    return fingerprint_edits(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all."""
    return nearest_vectors(spark, read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    ``vocabulary`` is a model file; by default the BPE model in the folder that TOKENIZER_DIR names.
    """
    pieces = load_vocabulary(vocabulary or default_vocabulary())
    decoded = decode_documents(encode_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), pieces), pieces)
    same = F.coalesce(F.col("decoded") == F.translate("text", SPACE, " "), F.col("text").isNull())
    return decoded.select("doc_id", "n_tokens", "token_ids", same.alias("round_trip"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints over three-word runs, and groups of documents that are at most three bits apart."""
    return simhash_groups(spark, read_table(spark, sf_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """How well a byte-level and a SentencePiece tokenizer match on every document.

    ``tokenizers`` are their files; by default those in the folder that TOKENIZER_DIR names.
    """
    aligned = align_tokenizers(spark, read_table(spark, sf_dir, "documents"), *(tokenizers or default_tokenizers()))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
