"""Tokenising, counting and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attendflow.llm.packing import pack_documents, sum_of_squares
from attendflow.llm.token_counts import count_tokens
from attendflow.llm.vocabulary import TokenIds, read_tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)


def ids_of(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer(spark, FILE, by_word=True)


with open(FILE, "rb") as file:
    BY_WORD = TokenIds(".json", True, file.read())


@settings(max_examples=300, deadline=None)
@given(st.text() | st.lists(st.sampled_from(["<|endoftext|>", "don't", " ", " ", "́", "\x01", "\x1c", "É", "İ", "ab"])).map("".join))
def test_word_by_word_equals_whole_texts(text):
    assert np.frombuffer(next(BY_WORD.of([text.encode("utf-8", "ignore")])), "<u4").tolist() == ids_of(text.encode("utf-8", "ignore").decode())


def test_many_new_words_are_encoded_in_small_calls():
    with open(FILE, "rb") as file:
        words = TokenIds(".json", True, file.read())
    sizes, encode = [], words._encode
    words._encode = lambda text: sizes.append(len(text.split())) or encode(text)
    text = " ".join(f"made{i}up" for i in range(5000))  # made up for the test
    assert np.frombuffer(next(words.of([text.encode()])), "<u4").tolist() == ids_of(text)
    assert max(sizes) < 2048  # with a mark between any two words


def test_counts_and_cache(spark, odd_docs, no_docs, tokenizer, scratch_dir):
    cache = os.path.join(scratch_dir, "cache")
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), len(ids_of(r.text))) for r in odd_docs.collect())
    for _ in range(2):
        found = count_tokens(odd_docs, tokenizer, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()
    assert count_tokens(no_docs, tokenizer, os.path.join(scratch_dir, "none")).count() == 0


def test_pieces_rebuild_every_document_and_fill_sequences_without_gaps(odd_docs, no_docs, tokenizer):
    rows = pack_documents(odd_docs, tokenizer, capacity=512).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    pieces = defaultdict(dict)
    places = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == 512 * r.piece
        pieces[r.doc_id][r.piece] = bytes(r.ids)
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        whole = b"".join(pieces[doc_id][k] for k in sorted(pieces[doc_id]))
        assert zlib.crc32(whole) == zlib.crc32(np.array([*ids_of(text), 1], "<u4").tobytes())
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(no_docs, tokenizer).count() == 0


def test_sum_of_squares_stays_near_the_least_number_of_sequences():
    lengths = np.sort(np.random.default_rng(1).integers(1, 400, 4000))[::-1]
    places, _ = sum_of_squares(lengths, 1000)
    assert places.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 1000) + 2


def test_words_that_end_in_marks_give_the_tokens_of_the_whole_text():
    with open(FILE, "rb") as file:
        data = file.read()
    text = "Word word. Word, x1; 7. 2027! é. naïve, A?! don't. it's: ... a.. ,a .5 ß? ́. end.́ Of"
    expected = Tokenizer.from_buffer(data).encode(text, add_special_tokens=False).ids
    ids = next(TokenIds(".json", True, data).of([text.encode()]))
    assert np.frombuffer(ids, "<u4").tolist() == expected
