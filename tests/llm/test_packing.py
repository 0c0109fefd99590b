import math
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import packing, queries
from cohortlens.llm.packing_plan import plan_packing
from cohortlens.llm.tokens import Encoder
from tests.support.compare import assert_same_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_pieces(tokenizer_path: str, rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append((doc_id, piece, start, len(piece_ids), checksum(piece_ids)))
    return pieces


def checksum(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def assert_no_gaps(packed: pd.DataFrame, capacity: int) -> int:
    sorted_pieces = packed.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pieces.offset + sorted_pieces.length
    ).all() and end_offsets.max() <= capacity
    assert set(packed.sequence_id) == set(range(packed.sequence_id.nunique()))
    return packed.sequence_id.nunique()


def test_packed_sequences_query_matches_reference_with_little_padding(
    spark, shared_corpus, tokenizer_path
):
    packed = queries.packed_sequences(spark, shared_corpus).toArrow()
    documents = pd.read_parquet(f"{shared_corpus}/documents.parquet").itertuples(
        index=False
    )
    assert_same_rows(
        packed.select(PIECE_COLUMNS), reference_pieces(tokenizer_path, documents, 2048)
    )
    assert assert_no_gaps(packed.to_pandas(), 2048) <= math.ceil(
        1.005 * packed.to_pandas().length.sum() / 2048
    )


@pytest.mark.usefixtures("many_partitions")
def test_packs_edge_case_rows_into_contiguous_sequences(
    odd_docs, odd_rows, no_docs, tokenizer_path
):
    packed = packing.pack_pieces(
        packing.tokenise_into_pieces(odd_docs, tokenizer_path, 256, keep_ids=True), 256
    )
    expected = reference_pieces(tokenizer_path, odd_rows, 256)
    assert_same_rows(packed.select(PIECE_COLUMNS), expected)
    assert_no_gaps(packed.drop("ids").toPandas(), 256)
    sequences = packing.assemble_sequences(packed).toPandas()
    actual = [
        piece_ids
        for row in sequences.itertuples()
        for piece_ids in np.split(row.ids, np.cumsum(row.lengths)[:-1])
    ]
    assert sorted(map(checksum, actual)) == sorted(piece[-1] for piece in expected)

    assert packing.pack_pieces(
        packing.tokenise_into_pieces(no_docs, tokenizer_path)
    ).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        packing.pack_pieces(packed, 100)


@given(
    st.lists(st.integers(1, 60), min_size=1),
    st.sampled_from([0, 0.1, 1 / 3, 1]),
    st.integers(1, 12),
)
@settings(deadline=None, max_examples=200)
def test_plan_places_each_item_exactly_once(lengths, large_share, groups):
    plan = plan_packing(Counter(lengths), 60, large_share, groups)
    rows = []
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        placement = max(
            placement for placement in plan.placements if placement.first_rank <= rank
        )
        slot, sequence_index = divmod(rank - placement.first_rank, placement.sequences)
        rows.append(
            (
                placement.first_sequence + sequence_index,
                placement.offset + slot * length,
                length,
            )
        )
    assert (
        assert_no_gaps(
            pd.DataFrame(rows, columns=["sequence_id", "offset", "length"]), 60
        )
        == plan.sequences
    )


def test_configuration_packing_outperforms_best_fit_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert plan_packing(histogram, 100, large_share=1, groups=1).sequences == 1100
    assert plan_packing(histogram, 100, large_share=0.2, groups=10).sequences == 900


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    rng = random.Random(6)
    histogram = {
        length: rng.randrange(10**10 // (length + 200)) + 1 for length in range(1, 2048)
    }
    plan = plan_packing(histogram, 2048, 1 / 3, 256)
    assert len(plan.placements) < 20_000
    assert (
        plan.sequences
        <= 1.003 * sum(length * count for length, count in histogram.items()) / 2048
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_path):
    tokenizer_json = Path(tokenizer_path).with_name(request.param).read_text()
    return Encoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    *"'s ' İ Σ ab 7 </w> <|endoftext|>".split(),
]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
