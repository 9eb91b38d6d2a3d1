import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.queries import tokenizer_path


def check_packed(rows, docs, size=packing.SEQUENCE_TOKENS):
    reference = Tokenizer.from_file(tokenizer_path())
    reference.encode_special_tokens = True
    want = []
    for doc_id, text in docs:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0] if len(ids) <= size else sorted({0, *range(len(ids) % size, len(ids), size)})
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want.append((doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(want, key=key)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(by_sequence), sum(r[3] for r in rows)


def test_pieces_match_the_tokenizer_and_fill_sequences(documents):
    rows = packing.pack_documents(documents, tokenizer_path()).collect()
    made, tokens = check_packed(rows, documents.select("doc_id", "text").collect())
    assert made <= 1.03 * -(-tokens // packing.SEQUENCE_TOKENS)


def test_odd_rows(odd_docs):
    check_packed(packing.pack_documents(odd_docs, tokenizer_path()).collect(), odd_docs.select("doc_id", "text").collect())
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_path()).count() == 0


def test_sequences_hold_the_ids_of_their_pieces(odd_docs):
    packed = packing.pack_documents(odd_docs, tokenizer_path(), keep_ids=True)
    by_id = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert by_id[r.sequence_id][r.offset : r.offset + r.length] == r.ids


def test_text_that_the_fast_splitter_refuses():
    encoder = packing.Encoder(tokenizer_path())
    text = "a" + " " * 3_000_000 + "b <|endoftext|>"
    assert encoder(text) == encoder._reference(text)


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_best_fit_takes_the_tightest_open_bin_and_closes_the_fullest(open_bins):
    rng, size = random.Random(open_bins), 40
    packer, free = packing.BestFit(size, open_bins), {}
    for _ in range(3000):
        length = rng.randint(1, size)
        bin_id, offset = packer.place(length)
        fits = [f for f in free.values() if f >= length]
        if fits:
            assert free[bin_id] == min(fits)
        else:
            assert bin_id not in free
            if len(free) == open_bins and length < size:
                free.pop(min(free, key=lambda b: (free[b], -b)) if list(free.values()).count(min(free.values())) == 1 else next(b for b in free if free[b] == min(free.values()) and b not in sum(packer.bins, [])))
            free[bin_id] = size
        assert offset == size - free[bin_id]
        free[bin_id] -= length
        if not free[bin_id]:
            del free[bin_id]
        assert sorted(free) == sorted(sum(packer.bins, [])) and len(free) <= open_bins
