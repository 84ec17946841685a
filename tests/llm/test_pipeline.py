"""The corpus pipeline from documents to shards, on small invented tables."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weatherloom.sources.versioned import TableStore


def prose(seed: int, n: int) -> str:
    """Invented words that look alike in every run."""
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice("ba ke li mo nu ra se ti vo za".split(), pick.integers(2, 5))) for _ in range(n))


@pytest.fixture()
def tables(spark, scratch, monkeypatch):
    """Documents 0 to 29 are clean, 30 to 59 junk, 60 to 64 copies of 0 to 4; 70 holds a benchmark item, 71 a short one."""
    item = prose(900, 20)
    rows = [(k, prose(k, 80)) for k in range(30)] + [(30 + k, "!! ".join(prose(100 + k, 80).split()).upper()) for k in range(30)]
    rows += [(60 + k, prose(k, 80).title()) for k in range(5)] + [(70, f"{prose(70, 60)} {item}"), (71, f"{prose(71, 60)} Is it so? {prose(72, 9)}")]
    rows += [(80, None), (81, ""), (None, prose(82, 60))]
    docs = spark.createDataFrame([(k, t, "en", None if k == 5 else "ab"[(k or 0) % 2]) for k, t in rows], "doc_id long, text string, lang string, source string")
    docs.withColumns({"_score": F.lit(1), "_leaks": F.lit("x"), "fingerprint": F.lit(2)}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < 30)) for k in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "is it so"), (3, "ba")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    Path(scratch, "byte_bpe_50k.tiktoken").write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    return scratch


def test_a_stopped_run_goes_on_where_it_was(spark, tables, monkeypatch):
    folder, started = f"{tables}/run", []

    def watched(name, stage, fails):
        def run(*arguments):
            started.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*arguments)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, f, k == 3) for k, (n, f) in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, f, False) for n, f in stages])
    found = corpus_pipeline.run(spark, tables, folder).collect()
    names = [n for n, _ in stages]
    assert started == [*names[:4], *names[3:]]

    store = TableStore(spark, folder)
    kept = [{r.doc_id for r in store.read(f"stage{k}").select("doc_id").collect()} for k in range(4)]
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert all(store.read(f"stage{k}").columns == documents.columns for k in range(4))
    assert set(range(30)) <= kept[0] and not kept[0] & set(range(30, 60))
    assert kept[1] == kept[0] - set(range(60, 65)) - {81}
    assert kept[2] == kept[1] - {70, 71}
    assert kept[3] <= kept[2]
    mixed = {r.doc_id for r in store.read("stage3").where("text is not null and doc_id is not null").collect()}
    assert {k for r in found for k in r.doc_ids} == mixed and sorted(r.slot for r in found) == list(range(len(found)))


def test_an_empty_corpus_gives_no_sequences(spark, tables, scratch):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
