"""The order of shingles in near-duplicate search, and the packed lists of the language model."""

import numpy as np

from tastebud.llm import language_model, ngram_join


def test_shingles_of_rare_buckets_come_first_and_stay_distinct():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2)
    hashes = np.unique(hashes)
    ranks = np.arange(1 << ngram_join._BUCKET_BITS, dtype=np.uint32)[::-1]
    ordered = ngram_join._ordered(hashes, ranks)
    assert len(np.unique(ordered)) == len(hashes)
    buckets = hashes >> ngram_join._REST_BITS
    assert (ordered >> ngram_join._REST_BITS).tolist() == sorted(ranks[buckets.astype(np.int64)].tolist())


def test_packed_lists_come_back_unchanged():
    for values in (np.zeros(0, np.uint64), np.array([0, 7, 2**64 - 1], np.uint64), np.array([-1.5, 0, -np.inf]),
                   np.arange(-5, 5)):
        again = language_model._unpack(language_model._pack(values), values.dtype)
        assert again.dtype == values.dtype and again.tolist() == values.tolist()
