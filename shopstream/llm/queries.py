"""Jobs over a folder of tables, one per operator, with production parameters.

Each takes (spark, data_dir) and returns a DataFrame over the whole table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import collocations, cover_tree, lines, mixing, neighbours, personal, quality, repeats, resampling, similar
from . import tokens, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, base failures and verdict of the current policy."""
    ledger = quality.measure(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return quality.apply_policy(ledger).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails("base").alias("base_failed"), "kept", "failures",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without blocks of lines that other documents hold too."""
    return lines.drop_repeated_chunks(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    taken = F.col("size") * F.col("copies")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    ``rank_file`` defaults to the English byte-level vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", tokens.token_ids(spark, F.col("text"), rank_file).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(tokens.packed_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(tokens.token_bytes(spark, F.col("ids"), rank_file), 256).alias("decoded_sha256"),
    )


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words without the 50-word sequences that earlier documents hold."""
    rest = repeats.drop_repeated_words(_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or in a chain."""
    return similar.duplicate_groups(_table(spark, data_dir, "documents"), size=4, share=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return urls.judge(_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal.spans(F.col("text"), personal.train(docs)).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        own = F.filter("s", lambda x: x["certain"] & (x["kind"] == kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    certain = F.filter("s", lambda x: x["certain"])
    return found.select(
        "doc_id",
        *map(count, personal.KINDS),
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to others with a cosine of 0.9 or more, and the group they form."""
    return cover_tree.similar_vectors(_table(spark, data_dir, "embeddings"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark texts, drawn by weight and chance."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
