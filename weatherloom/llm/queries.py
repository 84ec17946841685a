"""Ready-made jobs over a folder of corpus tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import html, leaks, lines, mixing, neighbours, phrases, quality, ranking, rules, sequences, simhash, surrogates
from weatherloom.session import run_folder

#: The secret of the surrogates and of the training order, for runs that must agree with each other.
DEFAULT_KEY = 20_260_202


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The byte-pair ranks in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    documents = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    weights = quality.fit(documents, read(spark, tables_dir, "labels").where(~held_out))
    scored = quality.with_score(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds a passage, with the edits in the closest place; ``short`` items are held whole."""
    found = leaks.with_leaks(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates, and the number of places changed."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(documents, str(DEFAULT_KEY))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; where each sequence went and whose text it holds."""
    documents = read(spark, tables_dir, "documents")
    return sequences.write_shards(documents, rank_file(), run_folder(spark, "shards"), key=DEFAULT_KEY)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = html.extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and the number of lines cut."""
    return lines.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language's histograms, and verdict for every document."""
    return rules.judge(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes."""
    found = mixing.mix(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return ranking.best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), keep=10)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near vectors for every twentieth vector."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), every=20, keep=20)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    found = phrases.collocations(read(spark, tables_dir, "documents"), longest=5, least=100, keep=2000)
    return found.withColumn("rank", F.col("rank").cast("long"))
