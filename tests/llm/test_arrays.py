"""The helpers that the operators use inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerbook.llm.arrays import (
    slice_by_size,
    rebatch_by_group,
    rolling_hashes,
    rolling_min,
)
from brokerbook.llm.words import Words, non_whitespace_mask, alphanumeric_mask

NON_WHITESPACE_CHARS = non_whitespace_mask()


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_windows_hash_alike_exactly_when_they_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint8), width).tolist()

    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(np.array(values, np.uint8), width).tolist() == [
        min(window) for window in windows
    ]


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_items_and_overshoot_by_one_at_most(sizes, limit):
    slices = [sizes[part] for part in slice_by_size(np.array(sizes, int), limit)]

    assert sum(slices, []) == sizes
    assert all(part and sum(part[:-1]) < limit for part in slices)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_no_group_is_divided_between_batches(keys, batch_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    recut = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]

    assert sum(recut, []) == keys
    assert sum(len(set(batch)) for batch in recut) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.text("aAbİß\x00 \n\u00a0🙂"), min_size=1))
def test_words_are_those_of_a_plain_split(texts):
    words = Words.of(pa.array(texts), NON_WHITESPACE_CHARS)
    starts, ends, counts = words.spans()
    plain = [word for text in texts for word in text.lower().split()]
    hashes = words.hashes(starts, ends).tolist()

    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(plain, hashes, strict=True))) == len(set(plain)) == len(set(hashes))
    )


def test_joined_words_lose_case_and_punctuation():
    points, sizes = Words.of(
        pa.array(["  Hello,  “Wörld”!", "", "?", "x"]), alphanumeric_mask()
    ).joined()

    assert "".join(map(chr, points)) == "hello wörld x "
    assert sizes.tolist() == [12, 0, 0, 2]
