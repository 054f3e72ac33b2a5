import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerbook.llm.arrays import concat_ranges
from brokerbook.llm.prefix_free import PrefixFreeParse
from brokerbook.llm.queries import read_table, repeated_span_report
from brokerbook.llm.repeated_spans import BUCKET_WINDOWS, remove_repeated_spans
from tests.comparing import assert_rows, track_shuffle_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)

PASSAGE = generate_text(600, 120, "ba ko mi tu re sa lo")
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (n, f"{generate_text(n, 30)} {PASSAGE} {generate_text(-n - 50, 30)}")
        for n in range(12)
    ),
    *((20 + n, replace_random_words(generate_text(601, 400), n, 4)) for n in range(4)),
    (30, "ab" * 6000),
    (31, "c" * 400),
    (32, "d" * 401),
    (33, f"{generate_text(602, 80)}|{generate_text(602, 80)}"),
    (34, f"é{generate_text(603, 100).encode().hex()[:399]}é"),
    (35, f"è{generate_text(603, 100).encode().hex()[:399]}è"),
    (36, PASSAGE[:399]),
    (37, PASSAGE[399:]),
]


def remove_repeated_spans_brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def flag_shared_passages_brute_force(rows, n_words):
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    ngrams_per_doc = [
        {
            tuple(words[start : start + n_words])
            for start in range(len(words) - n_words + 1)
        }
        for words in tokenized_docs
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_per_doc
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"\xff", b"abaab", b"ba" * 7]), min_size=1
        )
    ),
    st.data(),
)
def test_prefix_free_parse_sorts_suffixes(fragment_lists, data):
    depth = data.draw(st.integers(1, 30))
    spacing = data.draw(st.sampled_from([2, 4, 32]))
    strings = [
        b"".join(fragments).ljust(depth, b"b")
        for fragments in [*fragment_lists, [b"ab"]]
    ]
    parse = PrefixFreeParse(pa.array(strings), depth, spacing)

    positions, matches_next = parse.sort(
        concat_ranges(parse.bounds[:-1], np.diff(parse.bounds) - depth + 1)
    )

    windows = [b"".join(strings)[start : start + depth] for start in positions]
    assert windows == sorted(
        text[start : start + depth]
        for text in strings
        for start in range(len(text) - depth + 1)
    )
    assert matches_next.tolist() == [
        window == next_window for window, next_window in zip(windows, windows[1:])
    ]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_windows"), [(400, BUCKET_WINDOWS), (400, 150), (25, 40)]
)
def test_span_removal_matches_brute_force(spark, min_bytes, bucket_windows):
    result_df = remove_repeated_spans(
        create_documents_df(spark, DOCUMENTS), min_bytes, bucket_windows
    )

    assert_rows(result_df, remove_repeated_spans_brute_force(DOCUMENTS, min_bytes))


def test_frequent_passage_does_not_shuffle_one_row_per_overlapping_window(spark):
    def random_hex(seed, length):
        return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)

    rows = [
        (n, random_hex(n, 300) + random_hex("common", 340) + random_hex(-n, 300))
        for n in range(1, 101)
    ]
    rows += [(200 + n, text[200:700]) for n, text in rows[:10]]

    with track_shuffle_rows(spark) as shuffle_row_counts:
        assert_rows(
            remove_repeated_spans(create_documents_df(spark, rows), 400, 2000),
            remove_repeated_spans_brute_force(rows, 400),
        )

    assert max(shuffle_row_counts) < 60 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_for_every_document(spark, small_book):
    rows = read_table(spark, small_book, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            bool(spans),
            shares_passage,
        )
        for (doc_id, n_bytes, spans, retained_bytes), shares_passage in zip(
            remove_repeated_spans_brute_force(rows, 400),
            flag_shared_passages_brute_force(rows, 51),
        )
    ]

    assert_rows(repeated_span_report(spark, small_book), expected)


def test_report_flags_repeats_regardless_of_document_length(spark, tmp_path):
    at_threshold = PASSAGE[:400]
    below_threshold = PASSAGE[::-1][:399]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, generate_text(5, 900)),
        (6, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = repeated_span_report(spark, str(tmp_path))

    assert_rows(
        report_df.select("doc_id", "has_repeats"),
        [(doc_id, doc_id <= 2) for doc_id, _ in rows],
    )


def generate_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{n}" for n in range(n_words))


def test_report_flags_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    above_threshold = generate_numbered_words("a", 51)
    at_threshold = generate_numbered_words("b", 50)
    intra_doc_repeat = generate_numbered_words("c", 51)
    passages = [
        above_threshold,
        above_threshold,
        above_threshold.upper().replace(" ", "\n"),
        at_threshold,
        at_threshold,
        f"{intra_doc_repeat} {intra_doc_repeat}",
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 20 * n)} <{n} {passage} {n}> {generate_text(50 + n, 70)}",
        )
        for n, passage in enumerate(passages)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = repeated_span_report(spark, str(tmp_path))

    assert_rows(
        report_df.select("doc_id", "n_removed", "shares_passage"),
        [(n, 0, n < 3) for n, _ in rows],
    )


@pytest.mark.parametrize("passage_words", [1, 4, 51])
def test_shared_passage_flags_match_brute_force(spark, passage_words):
    words = generate_numbered_words("w", 1800).split()
    duplicates = [(100, " ".join(words)), (101, " ".join(words))]
    excerpts = [
        (200 + n, " ".join(words[59 * n : 59 * n + 49 + n % 4])) for n in range(30)
    ]
    rows = [*DOCUMENTS, *duplicates, *excerpts]

    result_df = remove_repeated_spans(
        create_documents_df(spark, rows), passage_words=passage_words
    )

    expected = zip(
        remove_repeated_spans_brute_force(rows, 400),
        flag_shared_passages_brute_force(rows, passage_words),
    )
    assert_rows(result_df, [(*row, shares_passage) for row, shares_passage in expected])


def test_frequent_line_does_not_shuffle_one_row_per_overlapping_passage(spark):
    common_line = generate_numbered_words("x", 30)
    rows = [
        (
            n,
            f"{generate_numbered_words(f'{n}<', 50)} {common_line} {generate_numbered_words(f'{n}>', 50)}",
        )
        for n in range(100)
    ]

    with track_shuffle_rows(spark) as shuffle_row_counts:
        result_df = remove_repeated_spans(
            create_documents_df(spark, rows), passage_words=51
        )
        assert_rows(
            result_df.select("doc_id", "shares_passage"), [(n, False) for n, _ in rows]
        )

    assert max(shuffle_row_counts) < 25 * len(rows)


def test_empty_input_with_passage_detection_returns_no_rows(spark):
    assert (
        remove_repeated_spans(
            create_documents_df(spark, []), passage_words=51
        ).collect()
        == []
    )
