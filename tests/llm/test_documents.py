"""Corpus operators on documents, against brute-force versions over small invented rows."""

from __future__ import annotations

import base64
import itertools
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weatherloom.llm import components, leaks, lines, mixing, quality, rules, sequences, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int) -> list[str]:
    """Invented words that look alike in every run."""
    pick = np.random.default_rng(seed)
    parts = "ba ke li mo nu ra se ti vo za".split()
    return ["".join(pick.choice(parts, pick.integers(2, 5))) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source) for i, t, lang, source in rows], SCHEMA)


ODD = [(None, "no id here " * 5, "en", "a"), (90, None, "en", None), (91, "", None, "a"), (92, "one", "xx", "b"), (92, "one", "xx", "b")]


def odd_documents(spark):
    """Null ids, texts, languages and sources, an empty text, and a repeated row; columns that clash with results."""
    return documents(spark, ODD).withColumns({"score": F.lit(5), "kept": F.lit("x"), "leaks": F.lit(1), "fingerprint": F.lit(2), "n_cut": F.lit(3)})


def brute_fingerprint(text: str | None, n: int = 3) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + n]) for i in range(max(1, len(found) - n + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("aBÉß \t\n\x0b .!"), max_size=60))
def test_fingerprint_equals_bit_counts(text):
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_fingerprint_counts_more_shingles_than_a_byte_holds():
    text = " ".join(words(1, 1500) + ["same"] * 700)
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_every_two_bits_are_left_out_by_one_mask():
    masks = simhash.covering_masks()
    assert all(any(not (m >> i | m >> j) & 1 for m in masks) for i, j in itertools.combinations_with_replacement(range(64), 2))


def test_close_pairs_equal_all_pairs(spark):
    base = [int(x) for x in np.random.default_rng(3).integers(0, 1 << 62, 20)]
    values = sorted({b ^ flip for b in base for flip in (0, 1, 1 << 40 | 2, 7, 1 << 61)})
    rows = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    expected = {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(values), 2) if (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in simhash.close_pairs(rows).collect()} == expected
    with pytest.raises(ValueError):
        simhash.close_pairs(rows, 3)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, k) for k in range(50, 60)] + [(7, 7), (None, 3), (60, 59), (60, 59)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 31)} | {k: 50 for k in [*range(50, 61), 100]}


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(words(5, 400))
    rows = [(3, text, "en", "a"), (1, text.upper(), "en", "a"), (2, " ".join(words(6, 50)), "en", "b"), *ODD]
    docs = documents(spark, rows)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(3, 1), (1, 1), (2, 2), (None, None), (90, 90), (91, 90), (92, 92)}
    kept = simhash.one_of_each_group(docs.withColumn("fingerprint", F.lit(1)))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "90", "92", "None"]


def test_texts_that_share_an_id_are_grouped_apart(spark):
    one, two, three = (" ".join(words(k, 60)) for k in (70, 71, 72))
    docs = documents(spark, [(1, one, "en", "a"), (5, one, "en", "a"), (5, two, "en", "a"), (5, three, "en", "a"), (6, three, "en", "a")])
    assert sorted((r.doc_id, r.text) for r in simhash.one_of_each_group(docs).collect()) == sorted([(1, one), (5, two), (5, three)])


def test_classifier_learns_from_labels_and_scores_the_rest(spark):
    good = [(i, " ".join(words(i, 40)), "en", "a") for i in range(60)]
    bad = [(100 + i, "!! ".join(words(i, 40)).upper(), "en", "a") for i in range(60)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good[:40] + bad[:40]] + [(None, 1), (5000, 0), (92, None)], "doc_id long, quality int")
    how = quality.Training(sample=80, learners=2)
    weights = quality.fit(docs, labels, how)
    assert np.array_equal(weights, quality.fit(docs.repartition(3), labels, how))
    found = {r.doc_id: r.score for r in quality.with_score(docs.withColumn("score", F.lit("x")), weights, how).collect()}
    held_out = [i for i, *_ in good[40:] + bad[40:]]
    assert sum((found[i] >= 0.5) == (i < 100) for i in held_out) >= 38
    assert found[90] == found[91] and 0 <= found[91] <= 1
    assert set(quality.scores(pa.array(["a b", ""]), quality.fit(docs, labels.limit(0), how), how.scale)) == {0.5}


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    items = {k: " ".join(words(200 + k, 25)) for k in range(12)}
    rows, expected = [], {}
    for k, item in items.items():
        edited = item.split()
        edited[12] = "xx"
        rows.append((k, " ".join(words(300 + k, 60)) + "\n" + " ".join(edited).upper() + " " + " ".join(words(400 + k, 30)), "en", "a"))
        rows.append((50 + k, " ".join(words(500 + k, 120)), "en", "a"))
        expected[k] = {k}
    bench = spark.createDataFrame([*items.items(), (None, items[3]), (70, None), (71, ""), (72, "short")], "item_id long, text string")
    for block in (4 << 20, 300):  # one block, and many
        found = leaks.with_leaks(documents(spark, rows + ODD).withColumn("leaks", F.lit(0)), bench, block_bytes=block).where("size(leaks) > 0")
        assert {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect()} == expected
    assert leaks.with_leaks(documents(spark, rows), bench.limit(0)).where("size(leaks) > 0").count() == 0


def brute_edits(passage: str, text: str) -> int:
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_full_edit_distance():
    item = " ".join(words(9, 12))[:60]
    index = leaks.PassageIndex([1], [item], leaks.Passage())
    for cut, put in ((0, ""), (1, ""), (2, "zz"), (0, "qqq"), (3, "q")):
        text = "before " + item[:30] + put + item[30 + cut :] + " after"
        found = index.search(pa.array([text]))[0]
        assert found == [{"item_id": 1, "edits": brute_edits(item, text)}]


@pytest.mark.parametrize(("size", "edited"), [(60, [8]), (80, [9, 18, 27]), (60, [51]), (60, [5, 16, 27, 38]), (70, [3, 30, 66])])
def test_edited_parts_of_items_are_found_wherever_the_edits_stand(size, edited):
    for seed in range(8):
        item = " ".join(words(700 + seed, 60))
        part = list(item[100 : 100 + size])
        for k in edited:
            part[k] = "#"
        text = " ".join(words(800 + seed, 30)).upper() + "!" + "".join(part) + "!" + " ".join(words(900 + seed, 30))
        expected = min(brute_edits(item[k : k + 60], text) for k in range(90, 110 + size - 60))
        assert leaks.PassageIndex([1], [item], leaks.Passage()).search(pa.array([text]))[0] == [{"item_id": 1, "edits": expected}]


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Blue whale"), (2, "whale"), (3, " blue  "), (4, "whale"), (5, "!?"), (6, "été"), (7, "a b c d")]
    rows = [(1, "A BLUE\nWHALE.", "en", "a"), (2, "whales, bluewhale", "en", "a"), (3, "l'été a b c", "fr", "a"), (4, "whale" + "!" * 90, "en", "a"), *ODD]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found(**how):
        some = leaks.with_leaks(documents(spark, rows), bench, **how).where("size(leaks) > 0").collect()
        assert all(x.short and x.edits == 0 for r in some for x in r.leaks)
        return {r.doc_id: sorted(x.item_id for x in r.leaks) for r in some}

    assert found() == found(block_bytes=12) == {1: [1, 2, 3, 4], 3: [6], 4: [2, 4]}
    assert found(passage=leaks.Passage(least_words=2)) == {1: [1]}


@pytest.mark.parametrize("unit", ["-", "- ", "=-=|", "| --- "])
def test_long_repeats_take_seconds_and_hide_nothing(unit):
    around = [" ".join(words(k, 14)) for k in (31, 32)]
    index = leaks.PassageIndex([1], [around[0] + unit * 60 + around[1]], leaks.Passage())
    begin = time.monotonic()
    texts = [unit * (1_000_000 // len(unit)), around[0] + unit * 4000 + around[1], "x" + around[1]]
    assert [[x["edits"] for x in found] for found in index.search(pa.array(texts))] == [[], [0], [0]]
    assert time.monotonic() - begin < 20


def test_repeated_passages_stay_only_in_their_first_place(spark):
    shared = [" ".join(words(20 + k, 20)) for k in range(4)]
    alone = [" ".join(words(40 + k, 15)) for k in range(6)]
    texts = {
        5: [alone[0], *shared, alone[1]],
        6: [alone[2], *shared[:3], alone[3]],
        7: [*shared[1:], alone[4]],
        8: [alone[5], shared[0]],  # 20 words are no passage
        9: [" ".join(words(60, 55)), "x", " ".join(words(60, 55))],  # a passage repeated inside one text
    }
    rows = [(k, "\n".join(v), "en", "a") for k, v in texts.items()]
    found = {r.doc_id: r for r in lines.without_repeats(documents(spark, rows).withColumn("n_cut", F.lit("x"))).collect()}
    assert {k: r.n_cut for k, r in found.items()} == {5: 0, 6: 3, 7: 3, 8: 0, 9: 1}
    assert found[6].text == f"{alone[2]}\n{alone[3]}" and found[7].text == alone[4] and found[5].text == "\n".join(texts[5])
    assert lines.without_repeats(odd_documents(spark)).count() == len(ODD)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=30), st.integers(1, 12))
def test_windows_and_their_smallest_lines(hashes, least):
    h, w = np.array(hashes, np.int64), np.arange(len(hashes)) % 4
    starts, ends = lines.windows(w, least)
    enough = [(a, b) for a in range(len(h)) for b in range(a + 1, len(h) + 1) if w[a:b].sum() >= least]
    # Of the stretches with enough words, those that lose too many with their first or last line are the shortest.
    shortest = {(a, b) for a, b in enough if w[a] and w[a : b - 1].sum() < least or w[b - 1] and w[a + 1 : b].sum() < least}
    assert set(zip(starts.tolist(), ends.tolist())) == shortest
    picks = lines.fingerprints(h, w, starts, ends).tolist()
    assert picks == [min((k for k in range(a, b) if w[k]), key=lambda k: (h[k], k)) for a, b in zip(starts, ends)]


def brute_cuts(texts: dict[int, list[str]], least: int) -> set[tuple[int, int]]:
    """Lines with words in any stretch of ``least`` words that stands at an earlier place too."""
    seen, cut = {}, set()
    for doc in sorted(texts):
        own = texts[doc]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= least and seen.setdefault(tuple(own[a:b]), (doc, a)) < (doc, a):
                    cut |= {(doc, k) for k in range(a, b) if own[k]}
    return cut


def test_cut_lines_equal_a_brute_force(spark):
    pick = np.random.default_rng(8)
    pool = [" ".join(words(k, 1 + k % 5)) for k in range(6)] + [""]
    texts = {k: [pool[i] for i in pick.integers(0, 7, pick.integers(1, 14))] for k in range(60)}
    rows = documents(spark, [(k, "\n".join(v), "en", "a") for k, v in texts.items()])
    found = {(r.doc_id, k) for r in lines.repeated_runs(rows, 9).collect() for k in r.lines if texts[r.doc_id][k]}
    assert found == brute_cuts(texts, 9) and found


def test_cutting_takes_any_further_columns(spark):
    text = " ".join(words(3, 60))
    rows = documents(spark, [(1, text, "en", "a"), (2, text, "en", "a")]).withColumns({c: F.lit(7) for c in ("version", "_id", "_cut", "_row", "_text", "line")})
    found = lines.without_repeats(rows)
    assert found.columns == [*rows.columns, "n_cut"]
    assert {(r.doc_id, r.text, r.version, r._row, r._cut, r.n_cut) for r in found.collect()} == {(1, text, 7, 7, 7, 0), (2, "", 7, 7, 7, 1)}


def test_passages_with_a_line_known_from_elsewhere_are_cut(spark):
    texts = {}
    for k in range(12):  # each run has another of its lines in an unrelated text before it
        run = [" ".join(words(1000 + 10 * k + n, 10)) for n in range(6)]
        texts |= {200 + k: [" ".join(words(3000 + k, 60)), *run], 300 + k: [*run, " ".join(words(4000 + k, 60))]}
        texts |= {6 * k + n: [" ".join(words(5000 + 6 * k + n, 55)), run[n]] for n in range(6)}
    rows = [(k, "\n".join(v), "en", "a") for k, v in texts.items()]
    assert {r.doc_id: r.n_cut for r in lines.without_repeats(documents(spark, rows)).collect()} == {k: 6 * (k >= 300) for k in texts}


def test_rule_counts_equal_a_brute_force(spark):
    texts = ["a b c d e f a b c d e g", "x\n x\nx\n\n \nx", "# $ * & ||", "\x0b tab\tand\fmore ", "w " * 30, " ".join(words(1, 300)), "", None, "É é ñ"]
    rows = documents(spark, [(k, t, "en", "a") for k, t in enumerate(texts)])
    found = {r.doc_id: r for r in rules.judge(rows).collect()}
    for k, text in enumerate(t or "" for t in texts):
        w = WORD.findall(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {p for i, x in enumerate(windows) if often[x] > 1 for p in range(i, i + 5)}
        real = [line for line in text.split("\n") if WORD.search(line)]
        got = found[k]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (got.n_symbols, got.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(real) - len(set(real)))
        assert got.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_texts_far_from_their_language_are_rejected(spark):
    rows = [(k, " ".join(words(k, 90)), "en", "a") for k in range(30)]
    strange = [(50, "%% ".join(words(50, 90)), "en", "a"), (51, "1234 99 " * 3 + " ".join(str(n) for n in range(100, 200)), "en", "a"), (52, "7 " * 5, "en", "a")]
    found = {r.doc_id: r.kept for r in rules.judge(documents(spark, rows + strange)).collect()}
    assert all(found[k] for k, *_ in rows) and not any(found[k] for k in (50, 51, 52))
    assert rules.judge(odd_documents(spark)).count() == len(ODD)


def test_long_texts_without_function_words_are_rejected(spark):
    def sentence(seed: int, n: int) -> str:
        return " ".join(w for k, word in enumerate(words(seed, n)) for w in ((word, "the of and to in is".split()[k // 3 % 6]) if k % 3 == 0 else (word,)))

    rows = [(k, sentence(k, 300), "en", "a") for k in range(30)]
    strange = [(50, " ".join(words(50, 400)), "en", "a"), (51, " | ".join(words(51, 400)), "en", "a")]
    found = {r.doc_id: r for r in rules.judge(documents(spark, rows + strange)).collect()}
    assert all(found[k].kept for k, *_ in rows) and not found[50].kept and not found[51].kept
    assert found[50].class_distance < 0.1 < 0.2 < found[50].word_distance


def test_distance_of_histograms(spark):
    one, two = (F.array(*map(F.lit, x)) for x in ((0.5, 0.5, 0.0), (0.0, 0.5, 0.5)))
    row = spark.range(1).select(rules.distance(one, two), rules.distance(one, one), rules.distance(one, F.lit(None).cast("array<double>"))).first()
    assert row[0] == pytest.approx(0.5**0.5) and row[1] == 0 and row[2] is None


def brute_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    return target


def test_mix_meets_its_targets_and_repeats(spark):
    pick = np.random.default_rng(4)
    sources = ["b", "a", "Z", None, "é", "hot", "hot", "hot", "hot"]
    rows = [(k, "w " * int(pick.integers(0, 60)), "en", sources[k % 9]) for k in range(3000)]
    found = mixing.mix(documents(spark, rows)).collect()
    sizes = Counter()
    for r in found:
        sizes[r.source] += r.size
    targets, taken = brute_targets(sizes), Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mixing.mix(documents(spark, rows[::-1]).repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in found} == {(r.doc_id, r.copies) for r in again}


def test_rounding_keeps_words_and_expectation():
    sizes, parts = np.array([5.0, 3.0, 8.0, 2.0, 7.0]), np.array([0.3, 0.6, 0.5, 0.9, 0.1])
    runs = np.array([mixing.round_pairs(np.arange(5) + k, sizes, parts, 1) for k in range(4000)])
    assert np.allclose(runs @ sizes, parts @ sizes) and ((runs > 0) & (runs < 1)).sum(axis=1).max() <= 1
    assert np.abs(runs.mean(axis=0) - parts).max() < 0.04


def test_taking_copies_keeps_columns_and_odd_rows(spark):
    docs = odd_documents(spark)
    decided = {(r.doc_id, r.source): r.copies for r in mixing.mix(docs).collect()}
    taken = mixing.take(docs)
    assert taken.columns == docs.columns
    assert Counter((r.doc_id, r.source) for r in taken.collect()) == Counter({k: n * (2 if k[0] == 92 else 1) for k, n in decided.items() if n})
    assert mixing.take(docs.limit(0)).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 3000), st.integers())
def test_slots_are_a_permutation(total, key):
    assert sorted(sequences.permute(np.arange(total), total, key)) == list(range(total))


def test_shards_give_back_every_text(spark, scratch):
    ranks = b"\n".join(b"%s %d" % (__import__("base64").b64encode(bytes([b])), b) for b in range(256))
    layout = sequences.Layout(length=32, per_shard=10, end=256)
    rows = [(k, " ".join(words(k, k * 3)), "en", "a") for k in range(25)] + ODD
    where = sequences.write_shards(documents(spark, rows).coalesce(2), ranks, f"{scratch}/out", key=3, layout=layout).collect()
    assert sorted(r.slot for r in where) == list(range(len(where)))
    shards = {int(p.parent.name.split("=")[1]): np.fromfile(p, layout.record) for p in __import__("pathlib").Path(scratch).glob("out/shards/*/part-*")}
    packed = spark.read.parquet(f"{scratch}/out/sequences").withColumn("tokens", sequences.unpacked("tokens", layout))
    stored = packed.orderBy("part", "local").collect()
    in_shards = Counter(shards[r.shard][r.offset // layout.record.itemsize]["tokens"].tobytes() for r in where)
    assert in_shards == Counter(bytes(r.tokens) for r in stored) and sum(map(len, shards.values())) == len(where)
    tokens = np.concatenate([np.frombuffer(r.tokens, np.uint16)[: r.n_tokens] for r in stored])
    texts = [bytes(x[:-1].astype(np.uint8)).decode() for x in np.split(tokens, np.flatnonzero(tokens == 256) + 1) if len(x)]
    assert Counter(texts) == Counter(t for _, t, *_ in rows if t is not None)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == lines.without_repeats(none).count() == rules.judge(none).count() == mixing.mix(none).count() == 0


def test_long_runs_of_white_space_get_token_ids():
    encoding = sequences._encoding(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    assert sequences.token_ids(encoding, "a" + " " * 1_300_000 + "b").tolist() == [97, *[32] * 1_300_000, 98]
    assert sequences.token_ids(encoding, "").tolist() == []


def test_shards_are_found_with_one_computation_of_the_slots(spark, scratch):
    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    where = sequences.write_shards(documents(spark, [(1, "a text", "en", "a")]), ranks, f"{scratch}/out", key=3, layout=sequences.Layout(length=4, per_shard=2, end=256))
    plan = where.where("shard = 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and where.where("shard = 0").count() == 2
