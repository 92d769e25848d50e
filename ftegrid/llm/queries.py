"""The operators applied to the documents, embeddings and pages of a folder of Parquet tables.

Every function takes a session and the folder, and returns one row per row of
the table it works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.llm.divergence import source_divergence
from ftegrid.llm.embedding_duplicates import near_duplicate_vectors
from ftegrid.llm.importance import resample
from ftegrid.llm.language import fit_languages
from ftegrid.llm.licenses import scan_licenses
from ftegrid.llm.mixing import mix_sources, word_count
from ftegrid.llm.near_duplicates import near_duplicates
from ftegrid.llm.packing import pack_by_length
from ftegrid.llm.quality import fit_quality
from ftegrid.llm.sharding import interleaved_shards
from ftegrid.llm.toxicity import fit_toxicity
from ftegrid.llm.url_rules import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents whose labels no model sees."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return _judged(model.score(docs), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    return _judged(model.score(docs), 0.3)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    sizes = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixture = mix_sources(sizes)
    taken = mixture.spans.groupBy(F.col("number").alias("in"), F.col("doc_id").alias("id"), F.col("start").alias("from")).agg(F.sum("words").alias("taken"))
    sources = mixture.sources.select(F.col("source").alias("of"), "number", "source_size", "target")
    docs = mixture.documents.join(sources, F.col("source").eqNullSafe(F.col("of")))
    # A text without words starts where the next one does, and keys can be NULL or repeat.
    same = (F.col("number") == F.col("in")) & (F.col("start") == F.col("from")) & F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("size") > 0)
    return docs.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in shards of equal row counts and equal mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = interleaved_shards(docs, "doc_id", "source")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length bucket and batch, for training with little padding."""
    docs = _table(spark, folder, "documents").select("doc_id", word_count(F.col("text")).alias("length"))
    return pack_by_length(docs, "doc_id", "length")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "found.*")
    labels = F.array_sort(F.array_union("base_labels", F.col("blocks.label")))
    likeness = F.coalesce(F.array_max(F.col("blocks.containment")), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(likeness).alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight for a mixture like the benchmark texts, and the rank of those drawn."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters of the documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_languages(docs.where(~held))
    return model.predict(docs.select("doc_id", "text", held.alias("held_out"))).select("doc_id", "held_out", "lang_pred", "score")
