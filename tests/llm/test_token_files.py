"""Round trips of packed ids, and token files against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300))
@settings(max_examples=200, deadline=None)
def test_packed_ids_round_trip(ids):
    packed = token_files.pack_ids(np.array(ids, np.uint64))
    assert token_files.unpack_ids(packed, len(ids)).tolist() == ids


def test_a_run_of_small_ids_takes_few_words_among_large_ones():
    large, small = np.full(3_000, 50_000, np.uint64), np.ones(600, np.uint64)
    packed = token_files.pack_ids(np.concatenate((large, small, large)))
    assert len(packed) <= 2 * len(token_files.pack_ids(large)) + 600 // 60 + 2
    assert token_files.unpack_ids(packed, 6_600).tolist() == [*large, *small, *large]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def test_pieces_encode_like_whole_texts(tokenizer):
    rng, encode = random.Random(4), token_files.PieceEncoder(TOKENIZER)
    parts = [*"ab z  \t\n'sdé_1²½·́\xa0\x1c…€×ªſ中🙂-.", "<|endoftext|>", "'ll", " word"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_give_back_every_document(spark, odd_documents, documents, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    token_files.write_token_files(odd_documents, TOKENIZER, f"{scratch}/ids")
    rows = sorted(token_files.token_index(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    texts = {(r.doc_id, r.text) for r in odd_documents.collect()}
    by_id = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts}
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6]
    start = 0
    for r in rows:
        ids = np.array(by_id[r.doc_id], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(documents([]), TOKENIZER, f"{scratch}/none")
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0
