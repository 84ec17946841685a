"""Mix sources to target weights, with whole copies of documents.

Each source gets a target share of words; every document of a source is then due
the same fractional number of copies.  Pivotal rounding makes the fractions
whole: of two documents, mass moves at random from one to the other until one of
them is at 0 or 1.  Mass is measured in words, so a source's total never changes
and each document's expected copies stay what they were.  Documents are rounded
in small groups in parallel; the one document that stays fractional in a group
moves up a reduction tree, where the leftovers are rounded in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import join_source, stored
from weatherloom.operators.dimension import number_in_order
from weatherloom.session import work_root

WEIGHTS = (5, 2, 1)
_NEAR = 1e-9


def source_targets(sizes: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes(source, source_size)``, one row for each source, with the words to take from it as ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``total`` times all words.  No target
    exceeds ``most`` times its source; what is over is shared among the others by weight until none is above.
    """
    work_root(sizes.sparkSession)
    ranked = number_in_order(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_rank", F.lit(0)).drop("_null")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    open_ = ranked.withColumns({"_weight": weight, "_cap": most * F.col("source_size")}).checkpoint()
    goal = total * (open_.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0  # words for each unit of weight; it only rises, so a source at its cap stays there
    while True:
        full = F.col("_cap") <= share * F.col("_weight")
        capped, free = open_.agg(F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight")))).first()
        raised = (goal - (capped or 0.0)) / free if free else share
        if raised <= share * (1 + 1e-12):
            break
        share = raised
    return open_.select("source", "source_size", F.least("_cap", share * F.col("_weight")).alias("target"))


def round_pairs(keys: np.ndarray, sizes: np.ndarray, parts: np.ndarray, seed: int) -> np.ndarray:
    """The fractions ``parts`` after pivotal rounding in the given order: all 0 or 1 but for one at most."""
    out, open_ = parts.astype(float), -1
    chance = np.random.default_rng([seed, int(keys[0]) & 0xFFFFFFFFFFFFFFFF]).random(len(out)) if len(out) else []
    for k in range(len(out)):
        if not _NEAR < out[k] < 1 - _NEAR:
            out[k] = round(out[k])
            continue
        if open_ < 0:
            open_ = k
            continue
        a, b = out[open_] * sizes[open_], out[k] * sizes[k]
        up, down = min(sizes[open_] - a, b), min(a, sizes[k] - b)  # words that can move to the open one, and from it
        moved = up if chance[k] * (up + down) < down else -down
        out[open_], out[k] = (a + moved) / sizes[open_], (b - moved) / sizes[k]
        for i in (open_, k):
            if not _NEAR < out[i] < 1 - _NEAR:
                out[i] = round(out[i])
        open_ = next((i for i in (open_, k) if _NEAR < out[i] < 1 - _NEAR), -1)
    return out


def whole_copies(units: DataFrame, *, group: int = 300, seed: int = 1) -> DataFrame:
    """``units(source, key, size, copies)`` with ``copies`` rounded to whole numbers, up or down.

    Units of a source are dealt by key to groups of about ``group``; the leftovers of the groups are dealt again,
    until one is left for each source, which goes to the nearer number.  A source's words change by at most half the
    size of that unit.  The same units give the same copies, however they are partitioned.
    """
    whole = F.floor(F.col("copies") + _NEAR)
    start = units.select("source", "key", F.col("size").cast("double"), whole.cast("int").alias("_whole"), (F.col("copies") - whole).alias("_part"))
    fractional = (F.col("_part") > _NEAR) & (F.col("size") > 0)
    settled, left, schema = start.where(~fractional), start.where(fractional), start.schema

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        # Large units first, so that what stays fractional at the end is small.
        rows = rows.sort_values(["size", "key"], ascending=False, kind="stable")[schema.names]
        return rows.assign(_part=round_pairs(rows["key"].to_numpy(), rows["size"].to_numpy(), rows["_part"].to_numpy(), seed))

    groups, level = 2, 0
    while groups > 1:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / group).alias("_groups")).checkpoint()
        groups = counts.agg(F.max("_groups")).first()[0] or 0
        dealt = join_source(left, counts, F.col("key")).withColumn("_group", F.pmod(F.xxhash64("key", F.lit(level)), F.col("_groups")))
        rounded = stored(dealt.groupBy("source", "_group").applyInPandas(pairs, schema))
        is_whole = F.col("_part").isin(0.0, 1.0)
        settled, left, level = settled.unionByName(rounded.where(is_whole)), rounded.where(~is_whole), level + 1
    return settled.unionByName(left).select("source", "key", (F.col("_whole") + F.round("_part")).cast("int").alias("copies"))


def word_count(text: Column) -> Column:
    """Runs of characters other than the space and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """``(doc_id, source, _key, size, source_size, target, copies)`` for each row of ``documents(doc_id, text, source)``.

    ``copies`` is how often the mix takes the row, 0 to ``most``.  ``_key`` is a hash of id and text; rows equal in
    both and in source share one decision.  Null and empty texts have size 0 and one copy for each whole one due.
    """
    work_root(documents.sparkSession)
    key = F.xxhash64("doc_id", "text").alias("_key")
    rows = documents.select("doc_id", "source", key, word_count(F.col("text")).alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights=weights, total=total, most=most).checkpoint()
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = rows.groupBy("source", "_key").agg(F.sum("size").alias("size"))
    paid = join_source(units, targets, F.col("_key"))
    copies = whole_copies(paid.select("source", F.col("_key").alias("key"), "size", due.alias("copies")), seed=seed)
    decided = copies.select(F.col("source").alias("_s"), F.col("key").alias("_k"), "copies")
    joined = rows.join(decided, (F.col("_key") == F.col("_k")) & F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "_k")
    return join_source(joined, targets, F.col("_key"))


def take(documents: DataFrame, **how) -> DataFrame:
    """The rows of ``documents`` as often as :func:`mix` takes them, with the same columns."""
    taken = mix(documents, **how).where("copies > 0").select(F.col("_key").alias("_mix_key"), F.col("source").alias("_mix_source"), F.col("copies").alias("_mix_copies"))
    same = (F.xxhash64(documents["doc_id"], documents["text"]) == F.col("_mix_key")) & documents["source"].eqNullSafe(F.col("_mix_source"))
    often = documents.join(taken.distinct(), same)
    return often.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*[documents[c] for c in documents.columns])
