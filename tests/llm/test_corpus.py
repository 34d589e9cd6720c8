"""Cleaning and mixing documents, on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import disclosure, mixing, near_text, passages, preferences, toxicity
from ledgerline.llm.components import component_labels
from ledgerline.llm.shingles import word_hashes

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("n", "rs", "t", "lk")]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def without_repeats(rows, window):
    """What should be left, by comparing every window with all before it."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            gone[i : i + window] = [True] * window if run in seen else gone[i : i + window]
            seen.add(run)
        out[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(passages, "RANGE_BYTES", 3_000)
    shared = prose(0, 25)
    rows = [(i, f"{prose(i + 1, 60)}\n{shared if i % 3 == 0 else ''}\t{prose(-i, 9)}") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "a b é " * 30), (None, shared), (53, prose(2, 60)), (54, "x " * 100), (55, shared[:50])]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, block int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(df, window=8).collect()}
    assert got == without_repeats(rows, 8)
    assert passages.remove_repeats(df.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (33, 31)]
    rows = component_labels(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(21)} | {30: 30, 31: 30, 33: 30}


def test_near_duplicates(spark):
    base = prose(1, 300).split()
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base)) for k in range(12)]
    half = " ".join(base[:150]) + " " + prose(9, 150)
    rows = [(i + 10, t) for i, t in enumerate(near)] + [(1, prose(2, 300)), (2, half), (3, None), (4, ""), (5, "two words"), (6, "two words"), (None, near[0]), (1, prose(2, 300))]
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, copy string")
    got = {(r.doc_id, r.class_id) for r in near_text.near_duplicates(df).collect()}
    assert got == {(i, 10) for i in range(10, 22)} | {(None, 10), (1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 5)}
    kept = near_text.keep_one(df)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 10] and kept.columns == df.columns
    assert near_text.near_duplicates(df.limit(0)).count() == 0


def classes_of_all_pairs(texts, weights):
    """Smallest index of each text's class, by comparing every pair of texts."""
    bags = []
    for text in texts:
        hashes, weighs, _ = near_text.weighted_shingles(word_hashes([text.encode()])[0], weights)
        bags.append(dict(zip(hashes.tolist(), weighs.tolist(), strict=True)))
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = sum(min(a[h], b[h]) for h in a.keys() & b.keys())
            if shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_near_duplicates_in_one_large_group(spark):
    """Copies with changes of their own, words left out, or changes that a few share."""
    base, texts = prose(3, 150).split(), []
    for i in range(240):
        pick, words = random.Random(i), list(base)
        for place in pick.sample(range(150), i % 9):
            words[place] = f"own{i}" if i % 3 else ""
        if i % 4 == 0:  # far from the source, near each other
            shift = i % 5 * 20
            words[shift : shift + 40] = prose(i % 5, 40).split()
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = classes_of_all_pairs(texts, near_text.word_weights(df, "text"))
    assert 20 < len(set(expected.values())) < 220
    assert {r.doc_id: r.class_id for r in near_text.near_duplicates(df).collect()} == expected


def test_toxicity_learns_terms(spark):
    # Made-up insults; inflected ones share their first letters.
    rows = [(i, prose(i, 40) + (f" grobbel{'abcde'[i % 5]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(df.where("doc_id < 150"), features=10)
    scored = model.score(df.where("doc_id >= 150").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], df.schema)))
    assert all((r.score >= 0.5) == bool(r.toxic) and 0 <= r.score <= 1 for r in scored.collect())
    assert scored.columns == [*df.columns, "score"]


def test_toxicity_with_hashes_taken_before(spark):
    df = spark.createDataFrame([(i, prose(i, 40) + " grobbel" * (i % 4 == 0), int(i % 4 == 0)) for i in range(80)], "doc_id int, text string, toxic int")
    hashed = df.withColumn("h", F.xxhash64("text"))
    plain, given = (toxicity.fit(hashed, features=10, text_hash=name) for name in (None, "h"))
    assert plain.terms.vocabulary == given.terms.vocabulary and plain.share == given.share


def test_toxicity_without_both_labels(spark):
    df = spark.createDataFrame([(i, prose(i, 9), 0) for i in range(5)], "doc_id int, text string, toxic int")
    assert {r.score for r in toxicity.fit(df).score(df).collect()} == {0.0}
    assert {r.score for r in toxicity.fit(df.withColumn("toxic", F.lit(1))).score(df).collect()} == {1.0}
    assert toxicity.fit(df.limit(0)).score(df.limit(0)).count() == 0


def test_personal_data_and_disclosing_words(spark):
    # All addresses and numbers are made up for this test.
    rows = [(1, "write to a.b@mail.example.com, or 10.0.0.255 not 10.0.0.256"), (2, "card 4111 1111 1111 1111 +49 (30) 1234-567"), (3, None), (4, ""), (5, "é@x.de a@b.c_d@e.f 1" + "1" * 9000)]
    rows += [(10 + i, f"{prose(i, 30)} ask Zorbinax at zed@corp.example.com {prose(i + 99, 9)}") for i in range(6)] + [(30 + i, f"{prose(i, 40)} ask") for i in range(600)]
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id int, text string, word string")
    found = disclosure.find_personal_data(df).withColumn("hidden", disclosure.hide(F.col("text"), F.col("spans"))).withColumn("list", disclosure.span_list(F.col("spans")))
    got = {r.doc_id: r for r in found.collect()}
    assert got[1].list == "email:9:29,ip:34:44" and got[1].hidden == "write to <email>, or <ip> not 10.0.0.256"
    assert got[2].hidden == "card <card> <phone>" and got[3].hidden is None and got[4].hidden == ""
    assert got[5].list == "email:7:12,email:12:18"
    assert all("ask <term> at <email>" in got[10 + i].hidden for i in range(6))
    assert all(got[30 + i].list == "" for i in range(600))


def test_copied_documents_keep_disclosing_words(spark):
    # The name and the address are made up for this test.
    rows = [(i, f"{prose(i, 30)} ask Zorbinax at zed@corp.example.com {prose(i + 99, 9)}") for i in range(5)]
    rows += [(100 + i, rows[0][1]) for i in range(300)] + [(10_000 + i, prose(i, 40)) for i in range(2500)]
    # The same passage in texts that differ elsewhere is one passage, but many documents.
    rows += [(2000 + i, f"{prose(i + 5000, 30)} {rows[1][1]}") for i in range(20)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    hidden = found.where("text like '%Zorbinax%'").select(disclosure.hide(F.col("text"), F.col("spans")).alias("hidden")).collect()
    assert len(hidden) == 325 and all("<term> at <email>" in r.hidden for r in hidden)


def test_a_rare_name_in_two_passages_is_hidden(spark):
    # The name and the address are made up for this test.
    rows = [(i, f"{prose(i, 30)} ask Quillfen at fen@corp.example.com {prose(i + 99, 9)}") for i in range(2)] + [(10 + i, prose(i, 40)) for i in range(600)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id < 2")
    assert all("<term> at <email>" in r.hidden for r in found.select(disclosure.hide(F.col("text"), F.col("spans")).alias("hidden")).collect())


def test_mixing_meets_targets(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "en" if i % 5 else None, i % 2, 100) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, tokens long")
    drawn = mixing.draw(df, targets={"topic": {"0": 0.3, "1": 0.7}}, kept_share=0.4)
    sums = {r.topic: r.t for r in drawn.groupBy("topic").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert sums[1] / (sums[0] + sums[1]) == pytest.approx(0.7, abs=0.01) and sum(sums.values()) == pytest.approx(240_000, rel=0.01)
    assert drawn.where("drawn").count() == pytest.approx(2400, rel=0.08)
    topics = mixing.add_topics(spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (4, prose(1, 50))], "doc_id long, text string"), topics=2)
    assert {r.doc_id: r.tokens for r in topics.collect()} == {1: 0, 2: 0, 3: 2, 4: 50}


def test_topics_see_past_copies(spark):
    texts = [" ".join(random.Random(i).choices(WORDS[i % 2 :: 2], k=60)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for first in (F.min_by, F.max_by):  # copies of a text of either end of the hashes
        copied = df.agg(first("text", F.xxhash64("text")).alias("text")).select(F.explode(F.sequence(F.lit(100).cast("long"), F.lit(2600).cast("long"))).alias("doc_id"), "text")
        rows = mixing.add_topics(df.union(copied), topics=2).where("doc_id < 100").collect()
        even, odd = ({r.topic for r in rows if r.doc_id % 2 == i} for i in (0, 1))
        assert len(even) == len(odd) == 1 and even != odd


def test_preference_pairs(spark):
    # Made-up chats.
    turns = "conv_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (2, 0, "user", None), (3, 0, "user", "alone"), (None, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "")], turns)
    got = {r.conv_id: r for r in preferences.format_pairs(chosen, rejected).collect()}
    assert set(got) == {1, 2} and got[1].prompt == "<|user|>\nhi<|end|>\n" and got[2].prompt_turns == 0
    for side, word in (("chosen", "hello"), ("rejected", "no")):
        (span,) = got[1][f"{side}_spans"]
        assert got[1][side][span.start : span.end] == f"{word}<|end|>\n"
