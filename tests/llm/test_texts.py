"""Near duplicates, repeated passages and repetition against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from attendflow.llm import near_duplicates, passages, repetition
from attendflow.llm.components import components
from attendflow.llm.near_duplicates import near_duplicate_classes, one_of_each_class
from tests.llm.conftest import sentence


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_copies():
    """Texts made up for the test: three families of near copies, and single texts."""
    r = random.Random(11)
    texts = [sentence(r, 80) for _ in range(20)]
    for family in range(3):
        base = sentence(r, 120).split()
        for _ in range(15):
            words = base.copy()
            for _ in range(r.randint(0, 4)):
                words[r.randrange(len(words))] = "edit" + str(r.random())
            texts.append(" ".join(words))
    return texts


def check_links(spark, texts):
    sets = [shingle_set(text) for text in texts]
    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if texts[i] != texts[j] and a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i, texts[j]] = links[j, texts[i]] = 1
    expected = Counter(i for i, _ in links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: expected[i] for i in range(len(texts))}
    for i, r in found.items():
        assert r.n_copies == texts.count(texts[i]) - 1
        for j in range(len(texts)):
            if (i, texts[j]) in links:
                assert found[j].class_id == r.class_id


def test_links_equal_brute_force(spark):
    texts = edited_copies()
    check_links(spark, [*texts, texts[0], texts[-1], "", "one two"])


def test_groups_split_into_blocks_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    check_links(spark, edited_copies())


def test_one_row_of_each_class_stays(odd_docs, no_docs):
    kept = one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert kept.count() == near_duplicate_classes(odd_docs).select("class_id").distinct().count()
    assert one_of_each_class(no_docs).count() == 0
    assert near_duplicate_classes(odd_docs).count() == odd_docs.count()


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (200, 150), (150, 170)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90, 200: 150, 170: 150}


def test_shared_passages_are_cut_from_later_documents_only(spark):
    r = random.Random(2)
    shared = sentence(r, 70)
    heading = "a common heading of a few words"
    texts = [f"{heading}\n{sentence(r, 50)} {shared} {sentence(r, 50)}" for _ in range(4)] + [sentence(r, 90), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row["doc"].doc_id: row for row in passages.without_repeated_passages(docs).collect()}
    for i in (0, 4, 5, 6):
        assert rows[i].text == texts[i] and rows[i].removed == []
    middle = " ".join(shared.split()[20:50])
    for i in (1, 2, 3):
        assert middle not in rows[i].text and rows[i].text.startswith(heading)
        assert len(rows[i].text.split()) >= 106
        kept, end = [], 0
        for start, stop in rows[i].removed:
            kept.append(texts[i][end:start])
            end = stop
        assert "".join(kept) + texts[i][end:] == rows[i].text


def test_a_text_keeps_the_first_of_its_own_repeats(spark):
    r = random.Random(5)
    line, short = sentence(r, 45), sentence(r, 5)
    texts = [f"{sentence(r, 30)}\n{line}\n{sentence(r, 30)}\n{line}\n{sentence(r, 30)}", f"{short}\n" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row["doc"].doc_id: row.text for row in passages.without_repeated_passages(docs).collect()}
    middle = " ".join(line.split()[12:33])
    assert rows[0].startswith(texts[0][: texts[0].index(line) + len(line)])
    assert rows[0].count(middle) == 1 and len(rows[0].split()) >= 135
    assert rows[1].startswith(short) and len(rows[1].split()) < 20


def test_words_that_stand_in_pieces_in_several_texts_stay(spark):
    r = random.Random(7)
    pieces = [sentence(r, 16) for _ in range(12)]
    texts = [f"{sentence(r, 30)} {piece} {sentence(r, 30)}" for piece in pieces]
    texts.append(" ".join(pieces))
    # Whole units of under 20 words from each text, joined anew.
    hashes = passages.WordHashes()
    cuts = []
    for text in texts[:-1]:
        starts, words = passages.unit_starts(hashes.of(text.encode().split())), text.split()
        if starts[5] - starts[3] < 20:
            cuts.append(" ".join(words[starts[3] : starts[5]]))
    texts.append(" ".join(cuts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row["doc"].doc_id: row.text for row in passages.without_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(texts))


def test_repeated_lines_and_paragraphs_go_completely(spark):
    r = random.Random(9)
    common = [sentence(r, r.randint(20, 40)) for _ in range(8)]
    lines = [[r.choice(common) if r.random() < 0.4 else sentence(r, r.randint(1, 40)) for _ in range(10)] for _ in range(30)]
    seen, expected = set(), []
    for text in lines:
        expected.append([line for line in text if line not in seen and not seen.add(line)])
    # A paragraph that another text wraps differently.
    wrapped = [sentence(r, 9) for _ in range(4)]
    lines += [["before", "", *wrapped, "", "after"], ["first", "", " ".join(wrapped).title(), "", "last"]]
    expected += [["before", *wrapped, "after"], ["first", "last"]]
    texts = ["\n".join(text) for text in lines]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row["doc"].doc_id: row.text for row in passages.without_repeated_passages(docs).collect()}
    assert [[line for line in rows[i].split("\n") if line] for i in range(len(texts))] == expected


def test_long_runs_of_one_word_are_repeats_too(spark):
    r = random.Random(8)
    run = "na " * 60
    texts = [f"{sentence(r, 40)} {run}{sentence(r, 40)}", f"{sentence(r, 30)} {run * 2}{sentence(r, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row["doc"].doc_id: row.text for row in passages.without_repeated_passages(docs).collect()}
    assert rows[0] == texts[0]
    assert rows[1].split().count("na") < 20 and len(rows[1].split()) >= 60


def test_passages_on_odd_rows(odd_docs, no_docs):
    cleaned = passages.clean_passages(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    assert passages.clean_passages(no_docs).count() == 0


def test_suffix_array_repeats_equal_brute_force():
    r = random.Random(4)
    for _ in range(150):
        n, kinds = r.randint(1, 50), r.choice([1, 2, 3, 8])
        texts = sorted(r.randint(0, 2) for _ in range(n))
        words = [r.randint(1, kinds) for _ in range(n)]
        found = repetition.repeat_lengths(np.array(words, np.uint64), np.array(texts), 4)
        for i in range(n):
            best = 0
            for j in range(n):
                size = 0
                while i != j and max(i, j) + size < n and words[i + size] == words[j + size] and texts[i + size] == texts[j + size] == texts[i] == texts[j]:
                    size += 1
                best = max(best, size)
            assert found[i] == best or best < 4 and found[i] in (0, best)


def test_rules_count_windows_of_eight_words(odd_docs, no_docs):
    for row in repetition.apply_rules(odd_docs.where("doc_id < 38")).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = (row.text or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert repetition.apply_rules(no_docs).count() == 0


def test_one_repeat_may_not_make_up_much_of_a_text(spark):
    r = random.Random(10)
    once, again = sentence(r, 18), sentence(r, 110)
    texts = [f"{once} {sentence(r, 60)} {once}", f"{once} {sentence(r, 120)} {once}", f"{again} {sentence(r, 900)} {again}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {row.doc_id: row for row in repetition.apply_rules(docs, most_repeated=0.4).collect()}
    assert not any(row.base_failed for row in rows.values())
    assert [rows[i].kept for i in range(3)] == [False, True, False]


def test_filter_before_the_exchange_keeps_every_wanted_row(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 1 << 16)
    rows = spark.range(20_000).selectExpr("id * 7919 as node", "if(id % 10 = 0, null, id) as doc_id", "id")
    wanted = rows.where("id % 100 < 2")
    kept = {r.id for r in near_duplicates.likely_among(rows, wanted, "node", "doc_id").collect()}
    assert {r.id for r in wanted.collect()} <= kept and len(kept) < 1000
