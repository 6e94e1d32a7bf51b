"""Training corpus from raw documents, in stages that each write their result.

Quality rules reject documents, repeated blocks of lines are cut out, one document of each group of
near duplicates stays, the sources are mixed to their target weights, and the result is encoded to
token ids. Run it with ``python corpus_pipeline.py DATA_DIR``, where DATA_DIR holds the table
``documents``; the results go to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import lines, mixing, quality, similar, tokens
from shopstream.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass all quality rules of the current policy."""
    judged = quality.apply_policy(quality.measure(docs))
    return judged.where("kept").select(*(F.col(f"`{x}`") for x in docs.columns))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without blocks of lines that earlier ones hold; those with no text left go."""
    cut = lines.drop_repeated_chunks(docs)
    some = (F.col("n_chunks_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(some).drop("n_chunks_removed").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return similar.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; a document that it takes more than once has as many rows."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, token_ids) of each document of the mix."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "source", tokens.token_ids(spark, F.col("text"), ranks).alias("token_ids"))
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


#: Name and function of each stage; each gets what the one before has kept.
STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").alias("tokens")
    ).orderBy("source").show(1000, truncate=False)
