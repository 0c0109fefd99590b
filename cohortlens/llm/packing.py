"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark tokenises the documents, builds a histogram of piece lengths and ranks the pieces. The packing plan is
computed from that histogram, which has at most ``capacity`` entries, and each piece looks up its placement by rank.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    desc,
    struct,
    when,
)

from cohortlens.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    chunk_by_size,
    concat_ranges,
)
from cohortlens.llm.packing_plan import plan_packing
from cohortlens.llm.tokens import Encoder, broadcast_encoder, append_separator
from cohortlens.operators.ranking import add_row_number
from cohortlens.runtime import materialize

_TOKENISE_CHUNK_BYTES = 4 << 20


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    separator: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``separator``, and split into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``,
    ``ids_crc32`` (checksum of the token ids as little-endian 32-bit integers) and, with ``keep_ids``, the
    ``ids``. A null or empty text yields one piece containing only the separator. Duplicate rows yield
    duplicate pieces, null ids are preserved, other columns are ignored, and empty input yields no pieces.
    """
    tokenise = partial(
        _tokenise_batches,
        encoder=broadcast_encoder(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        separator=separator,
        keep_ids=keep_ids,
    )
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids
    )
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).mapInArrow(tokenise, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    large_share: float = 1 / 3,
    groups: int = 256,
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to the output of ``tokenise_into_pieces``; both are 0-based without gaps.

    See ``plan_packing`` for the algorithm and its parameters. Pieces of equal length are ranked by id,
    piece and checksum, so the result is deterministic. Duplicate pieces are all packed, usually into
    different sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Full-length pieces rank first and fill one sequence each, so exclude them from the plan to save groups.
    num_full = histogram.pop(capacity, 0)
    planned = np.array(
        plan_packing(histogram, capacity, large_share, groups).placements, np.int64
    ).reshape(-1, 4)
    placements = np.vstack(
        [[0, 0, max(num_full, 1), 0], planned + [num_full, num_full, 0, 0]]
    )

    def lookup_placement(row_numbers: pa.Array, lengths: pa.Array) -> pa.Array:
        ranks = row_numbers.to_numpy() - 1
        placement_idx = np.searchsorted(placements[:, 0], ranks, "right") - 1
        first_rank, first_sequence, num_sequences, offset = placements[placement_idx].T
        round_idx, sequence_idx = np.divmod(ranks - first_rank, num_sequences)
        return pa.StructArray.from_arrays(
            [first_sequence + sequence_idx, offset + round_idx * lengths.to_numpy()],
            ["sequence_id", "offset"],
        )

    ranked_df, _ = add_row_number(
        pieces, [desc("length"), "doc_id", "piece", "ids_crc32"], "_number"
    )
    placed_df = ranked_df.withColumn(
        "_place",
        arrow_udf(lookup_placement, "sequence_id long, offset long")(
            "_number", "length"
        ),
    )
    return placed_df.select(*pieces.columns, "_place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and piece ``lengths`` in offset order. Requires the ``ids`` column."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id", "flatten(pieces.ids) AS ids", "pieces.length AS lengths"
        )
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    capacity: int,
    separator: int,
    keep_ids: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _TOKENISE_CHUNK_BYTES):
            ids, token_counts = append_separator(
                *encoder().encode(batch["text"][chunk]), separator
            )
            pieces_per_doc = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
            piece_indices = concat_ranges(np.zeros_like(token_counts), pieces_per_doc)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"][chunk].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": np.fromiter(
                    map(zlib.crc32, np.split(ids, offsets[1:-1])), np.int64
                ),
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)
        pa.default_memory_pool().release_unused()
