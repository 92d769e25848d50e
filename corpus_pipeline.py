"""From raw documents to training batches.

Each stage takes the documents that the one before it kept.  ``run`` applies
all of them; the result of a stage is written as Parquet and read again, so a
lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.llm.mixing import mix_sources, word_count
from ftegrid.llm.near_duplicates import near_duplicates
from ftegrid.llm.packing import pack_by_length
from ftegrid.llm.quality import fit_quality
from ftegrid.llm.toxicity import fit_toxicity
from ftegrid.session import stored

LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5


def _scored(model, docs: DataFrame) -> DataFrame:
    """Every document whole, as ``doc``, with its ``score``; so no column of the documents can clash."""
    return model.score(docs.select(F.struct("*").alias("doc"), "text")).select("doc", "score")


def _numbered(docs: DataFrame) -> DataFrame:
    """Every document whole, as ``doc``, with a number ``row`` that no other has."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text looks like running prose.

    NULL and empty texts are scored as texts without words.  Without labels of
    both kinds, every document has the same score.
    """
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _scored(model, docs).where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not abusive; NULL and empty texts are not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _scored(model, docs).where(F.col("score") < LEAST_TOXICITY).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Every row counts as a document of its own, whether its doc_id is missing or
    repeated.  Documents without words all stay.
    """
    rows = _numbered(docs)
    kept = near_duplicates(rows.select("row", "doc.text"), key="row").where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mixture takes of every document.

    A document taken several times has a row for each time.  Where only some
    of its blocks are taken, the text holds these in their order.  Rows that
    agree in doc_id, source and text are taken alike.  A text without words
    adds nothing to the mixture and goes.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("key"))
    sizes = keyed.select(F.col("key").alias("doc_id"), "doc.source", word_count(F.col("doc.text")).alias("size")).distinct()
    spans = mix_sources(sizes).spans.groupBy("doc_id", "first_word", "words").agg(F.count(F.lit(1)).alias("times"))
    spans = spans.groupBy(F.col("doc_id").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("first_word", "words", "times"))).alias("spans"), F.max("times").alias("times")
    )
    taken = keyed.join(spans, "key").withColumn("time", F.explode(F.sequence(F.lit(1).cast("bigint"), "times")))
    now = F.filter("spans", lambda s: s["times"] >= F.col("time"))
    text = F.col("doc.text")
    whole = F.aggregate(now, F.lit(0).cast("bigint"), lambda n, s: n + s["words"]) == word_count(text)
    # The words are bound to a lambda variable, so the text is cut up once and not for every span.
    words = F.array(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)))
    cut = F.transform(words, lambda w: F.array_join(F.flatten(F.transform(now, lambda s: _part(w, s))), ""))
    fresh = taken.select("doc", F.when(whole, text).otherwise(cut[0]).alias("fresh"))
    changed = {"text": F.col("fresh")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("fresh").cast(docs.schema["n_chars"].dataType)
    return fresh.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def _part(words: Column, span: Column) -> Column:
    return F.slice(words, (span["first_word"] + 1).cast("int"), span["words"].cast("int"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its length in words, its length bucket and its batch.

    Copies of a text are spread over the batches as other documents are.
    Columns of the documents with the names of the results are replaced.
    """
    rows = _numbered(docs)
    packed = pack_by_length(rows.select("row", word_count(F.col("doc.text")).alias("length")), "row", "length")
    results = [c for c in packed.columns if c != "row"]
    return rows.join(packed, "row").select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in results], *results)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
