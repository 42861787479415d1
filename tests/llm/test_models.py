"""Mixing, fingerprints, licences, quality and language on small texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from attendflow.llm import language, mixing, quality, queries, simhash
from tests.llm.conftest import sentence


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, None: 2000, "e": 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 1, "e": 5}
    rows = [(s, n, weights[s]) for s, n in sizes.items()]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, source_size bigint, weight int")).collect()}
    free = (3015 - 30 - 15) / 2
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 30, "b": free, "c": 15, None: free, "e": 0}


def test_mix_repeats_rows_and_reruns_agree(odd_docs, no_docs):
    plan = queries.cyclic_mix(odd_docs)
    mixed = mixing.mix_sources(odd_docs, plan)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(odd_docs, plan).collect()))
    assert mixing.with_copies(odd_docs, plan).agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix_sources(no_docs, queries.cyclic_mix(no_docs)).count() == 0


def test_fingerprints_equal_a_plain_count_of_votes(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id < 38").distinct()
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs, "doc_id").collect()}
    terms = []
    for row in docs.collect():
        words = (row.text or "").lower().split() or [""]
        terms += [(row.doc_id, a, b) for a, b in zip(words, [*words[1:], None])]
    hashed = spark.createDataFrame(terms, "doc_id bigint, a string, b string").select(
        "doc_id", "a", "b", F.xxhash64(F.lit(0), "a", "b").alias("low"), F.xxhash64(F.lit(1), "a", "b").alias("high")
    )
    votes = {}
    for r in hashed.collect():
        weight = min(15, len(r.a) + len(r.b or ""))
        own = votes.setdefault(r.doc_id, [0] * 128)
        for bit in range(128):
            own[bit] += weight if ((r.low, r.high)[bit // 64] >> bit % 64) & 1 else -weight
    for doc_id, own in votes.items():
        assert [(found[doc_id][bit // 64] >> bit % 64) & 1 for bit in range(128)] == [int(v > 0) for v in own]
    assert simhash.fingerprints(no_docs, "doc_id").count() == 0


def test_block_tables_find_every_near_fingerprint(spark):
    r = random.Random(6)
    base = [[r.getrandbits(63), r.getrandbits(63)] for _ in range(20)]
    near = []
    for a, b in base:
        for flips in range(6):
            value = a | b << 64
            for bit in r.sample([*range(63), *range(64, 127)], flips):
                value ^= 1 << bit
            near.append([value & (1 << 64) - 1, value >> 64])
    queries_, index = (spark.createDataFrame([(x,) for x in rows], "fingerprint array<bigint>") for rows in (base, near))
    expected = {
        (tuple(a), tuple(b)) for a in base for b in near if bin(a[0] ^ b[0]).count("1") + bin(a[1] ^ b[1]).count("1") <= 3
    }
    found = simhash.near_fingerprints(queries_, index.distinct()).collect()
    assert {(tuple(x.fingerprint), tuple(x.near)) for x in found} == expected


def test_search_in_a_wide_radius_finds_every_pair(spark):
    r = random.Random(8)
    base = [[r.getrandbits(63), r.getrandbits(63)] for _ in range(30)]
    near = []
    for a, b in base:
        for flips in (19, 20, 20, 20, 20, 20, 21):
            value = a | b << 64
            for bit in r.sample([*range(63), *range(64, 127)], flips):
                value ^= 1 << bit
            near.append([value & (1 << 64) - 1, value >> 64])
    queries_, index = (spark.createDataFrame([(x,) for x in rows], "fingerprint array<bigint>") for rows in (base, near))
    found = simhash.near_fingerprints(queries_, index, 20).collect()
    assert len(found) == 30 * 6
    assert sorted(x.distance for x in found) == [19] * 30 + [20] * 150


def test_edited_copies_have_near_fingerprints(spark):
    r = random.Random(12)
    texts = []
    for _ in range(40):
        words = sentence(r, 250).split()
        edited = words.copy()
        for place in r.sample(range(250), 5):
            edited[place] = sentence(r, 1)
        texts += [" ".join(words), " ".join(edited)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {tuple(x.fingerprint): x.doc_id for x in simhash.fingerprints(docs, "doc_id").collect()}
    table = spark.createDataFrame([(list(x),) for x in found], "fingerprint array<bigint>")
    rows = simhash.near_fingerprints(table, table, simhash.EDITED).collect()
    pairs = [(found[tuple(x.fingerprint)], found[tuple(x.near)]) for x in rows]
    assert len(pairs) == len(set(pairs)) and all(a // 2 == b // 2 for a, b in pairs)
    assert sum(a < b for a, b in pairs) >= 38


def test_quality_model_tells_noise_from_prose(spark, odd_docs, no_docs):
    r = random.Random(8)
    rows = [(i, sentence(r, 80).capitalize() + "." if i % 2 else "#$% " + "BUY!! " * r.randint(5, 60), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.train(table.where("doc_id < 200"), table.select("doc_id", "label"))
    scored = quality.with_scores(table.where("doc_id >= 200"), model).select("doc.label", "score").collect()
    assert sum((s.score >= 0.7) == s.label for s in scored) >= 0.95 * len(scored)
    scores = [s.score for s in quality.with_scores(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.with_scores(no_docs, model).count() == 0


def test_languages_are_told_apart_by_their_letters(spark, odd_docs, no_docs):
    r = random.Random(9)
    letters = {"aa": "abcdeo", "bb": "xyzuio", "cc": "éàmnop"}
    rows = []
    for i in range(240):
        lang = list(letters)[i % 3]
        rows.append((i, " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(30)), lang))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language.train(table.where("doc_id < 150"))
    found = language.with_language(table.where("doc_id >= 150"), models, "lang").collect()
    assert sum(x.lang == x.lang_pred for x in found) >= 0.99 * len(found)
    blank = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 3")], "doc_id bigint, text string")
    assert {(x.lang_pred, x.rejected) for x in language.with_language(blank, models).collect()} == {("und", True)}
    assert language.with_language(odd_docs, models).count() == odd_docs.count()
    assert language.with_language(no_docs, models).count() == 0
