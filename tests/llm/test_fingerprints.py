import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.fingerprints import (
    BASES,
    MODULUS,
    PrefixHashes,
    longest_common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows


@given(st.lists(st.tuples(st.text(), st.text(), st.text()), min_size=1))
@settings(deadline=None)
def test_span_hash_matches_polynomial_hash_at_any_offset(parts):
    starts, lengths = (np.array([len(part[i]) for part in parts]) for i in (0, 1))
    actual = PrefixHashes(pa.array(map("".join, parts))).spans(starts, starts + lengths)
    for (_, span, _), hashes in zip(parts, actual.tolist()):
        assert hashes == [
            sum(ord(char) * base**power for power, char in enumerate(span)) % MODULUS
            for base in BASES
        ]


def test_longest_common_extension_and_spans_equal_match_reference(spark):
    rng, rows, expected = random.Random(7), [], []
    for row_id in range(600):
        text, other = (
            "".join(rng.choices("a😀", [30, 1], k=rng.randrange(70))) for _ in range(2)
        )
        start, other_start, length = (
            rng.choice([None, -1, *range(40)]) for _ in range(3)
        )
        in_bounds = (
            start is not None
            and other_start is not None
            and 0 <= start <= len(text)
            and 0 <= other_start <= len(other)
        )
        common_length = (
            len(commonprefix([text[start:], other[other_start:]])) if in_bounds else 0
        )
        rows.append((row_id, text or None, start, other, other_start, length))
        expected.append(
            (
                row_id,
                common_length,
                in_bounds and length is not None and 0 <= length <= common_length,
            )
        )
    df = corpus.frame(
        spark,
        rows,
        "number long, text string, here int, other string, there long, length int",
    )
    input_cols = ("text", "here", "other", "there")
    assert_same_rows(
        df.select(
            "number",
            longest_common_extension(*input_cols),
            spans_equal(*input_cols, "length"),
        ),
        expected,
    )


def test_compare_texts_returns_common_prefix_suffix_and_similarity(spark):
    long_text = corpus.prose(random.Random(8), 200_000)
    cases = [
        (None, "", 0, 0, 1.0),
        ("", "a", 0, 0, 0.0),
        ("same", "same", 4, 0, 1.0),
        ("a😀cd", "a😀Xcd", 2, 2, 0.8),
        ("aaa", "aaaa", 3, 0, 0.75),
        ("a", "a\x00", 1, 0, 0.5),
        (
            f"{long_text}x{long_text}",
            f"{long_text}y{long_text}",
            len(long_text),
            len(long_text),
            2 * len(long_text) / (2 * len(long_text) + 1),
        ),
    ]
    pairs_df = corpus.frame(
        spark,
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "n long, text string, other string",
    )
    actual = pairs_df.select(
        "n", compare_texts("text", "other").alias("it")
    ).selectExpr(
        "n",
        "it.common_prefix",
        "it.common_suffix",
        "it.likeness",
        "it.fingerprint = it.other_fingerprint",
    )
    assert_same_rows(
        actual, [(n, *case[2:], case[-1] == 1) for n, case in enumerate(cases)]
    )


def test_fingerprints_match_only_for_equal_texts(odd_docs, odd_rows, no_docs):
    actual = (
        odd_docs.select("text", fingerprint("text").alias("print"))
        .toPandas()
        .fillna("")
    )
    assert (
        len(actual) == len(odd_rows)
        and actual["print"].str.fullmatch("[0-9a-f]{40}").all()
    )
    assert (
        len(actual.drop_duplicates())
        == actual.text.nunique()
        == actual["print"].nunique()
    )
    assert no_docs.select(fingerprint("text")).isEmpty()
