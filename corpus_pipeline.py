"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and tokenise.

``run`` applies the stages in order.  Each reads what the one before stored, so a
run that is stopped can be taken up from the last stored stage.

All stages but the last return the columns of the documents, whatever further
columns there are.  Rows without ``doc_id`` go through all of them, judged by their
text alone.  Null and empty texts count as equal when near-duplicates are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import leaks, mixing, quality, queries, sequences, simhash
from weatherloom.session import run_folder
from weatherloom.sources.versioned import TableStore


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, takes for good.

    Equal texts score alike; a null text scores like an empty one.  Without labels every score is 0.5, and all stay.
    """
    weights, score = quality.fit(docs, queries.read(spark, sf_dir, "labels")), _unused(docs, "_score")
    return quality.with_score(docs, weights, column=score).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at two bits or fewer: the one with the smallest ``doc_id``.

    Of rows that are equal in ``doc_id`` and text one stays; rows without ``doc_id`` all stay.
    """
    return simhash.one_of_each_group(docs, shingle=3, distance=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, and no short item of three words or more.

    Shorter items, such as the answer "yes", stand in many clean texts.  Null and empty texts stay.
    """
    found, passage = _unused(docs, "_leaks"), leaks.Passage(least_words=3)
    return leaks.with_leaks(docs, queries.read(spark, sf_dir, "benchmark"), passage, column=found).where(F.size(found) == 0).drop(found)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to twice.  A null source is a source of its own."""
    return mixing.take(docs)


def write_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; where each sequence went and whose text it holds.  Null texts give no tokens."""
    return sequences.write_shards(docs, queries.rank_file(), run_folder(spark, "shards"), key=queries.DEFAULT_KEY)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("training shards", write_training_order),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; the result of the last.

    Stages that an earlier run stored whole in ``folder`` are not run again.  By default the folder is new.
    """
    store = TableStore(spark, folder or run_folder(spark, "corpus"))
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        if not store.exists(f"stage{number}"):
            store.publish(stage(spark, docs, sf_dir), f"stage{number}")
        docs = store.read(f"stage{number}")
    return docs
