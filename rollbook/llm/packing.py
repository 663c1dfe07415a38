"""Pack documents into training sequences using shortest-pack-first histogram packing.

Only the length histogram, with at most ``capacity`` entries, is collected to the driver. It is converted to
packing patterns with counts, and each piece is then assigned a slot in a pattern based on its global rank.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from rollbook.llm.batches import iter_chunk_slices, map_text_batches
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder, read_tokenizer_json
from rollbook.llm.words import to_binary_array, offsets_to_segment_ids
from rollbook.operators.joins import SideTable
from rollbook.operators.numbering import add_sequential_ids
from rollbook.outputs.scratch import materialize
from rollbook.session import create_local_df

DEFAULT_CAPACITY = 1024

# The lengths of the pieces in a sequence, in descending order.
PackingPattern = tuple[int, ...]

_PLACEMENTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, sequences bigint, at bigint"


def split_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``ids`` (little-endian
    uint32) and ``doc_tokens``. Null or empty text produces one piece containing only ``end_id``, and
    invalid UTF-8 is replaced with U+FFFD. Each row is treated as a separate document, even if its ID is null or
    duplicated. Other columns are dropped. A document's full text and token IDs must fit in task memory.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_json)
            for row_slice in iter_chunk_slices(batch["text"]):
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    end_id,
                    capacity,
                )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return map_text_batches(
        texts_df,
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    The input must have ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Pieces of equal length
    are ranked by ``doc_id`` and ``start``, and each duplicate gets its own slot. All input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    # The serial column is a tiebreaker that lets range partitioning split heavily duplicated pieces, avoiding skew.
    staged_df = materialize(
        nest_columns(
            pieces_df, "length", "doc_id", "start", serial=monotonically_increasing_id()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements_df = create_local_df(
        pieces_df.sparkSession,
        _iter_placements(shortest_pack_first(histogram, capacity), histogram),
        _PLACEMENTS_SCHEMA,
    )
    ranked_df = add_sequential_ids(
        staged_df, ["length", "doc_id", "start", "serial"], name="rank", after=-1
    )
    joined_df = ranked_df.join(broadcast(placements_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return unnest_columns(
        joined_df,
        sequence_id=expr("first_sequence + (rank - first_rank) % sequences"),
        offset=expr("at + length * ((rank - first_rank) DIV sequences)"),
    )


def pack_documents(
    docs: DataFrame, capacity: int = DEFAULT_CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Run ``split_documents`` and ``pack_pieces``, materializing the token IDs once and excluding them from ranking.

    ``copy`` is a zero-based index among pieces with the same ``doc_id`` and ``start``. It distinguishes
    the copies of a document that was repeated by data mixing.
    """
    pieces_with_id_df = split_documents(docs, capacity, tokenizer_path).withColumn(
        "piece", monotonically_increasing_id()
    )
    pieces_df = materialize(pieces_with_id_df)
    duplicates_window = Window.partitionBy(
        "doc_id", "start", when(isnull("doc_id"), col("piece"))
    ).orderBy("piece")
    piece_metadata_df = pieces_df.drop("ids").withColumn(
        "copy", row_number().over(duplicates_window) - 1
    )
    placements_df = materialize(
        pack_pieces(piece_metadata_df, capacity).select(
            "piece", "copy", "sequence_id", "offset"
        )
    )
    join_strategy = (
        "broadcast"
        if SideTable.of_numbers(placements_df, placements_df.count()).fits_broadcast
        else "merge"
    )
    return pieces_df.join(placements_df.hint(join_strategy), "piece").drop("piece")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded length (``tokens``) and ordered ``pieces``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which can be batched as is.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("tokens")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    return sequences_df.select(
        "sequence_id",
        rpad(
            token_ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are processed in descending order and always added to the shortest packs. New packs are opened
    only when those have no room, and only as many as needed. Each length splits at most one pattern and
    creates at most two, so there are at most ``3 * capacity`` patterns.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []

    def push_packs(pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(pack_heap)
            num_extended = min(count, remaining)
            push_packs((*pattern, length), num_extended)
            push_packs(pattern, count - num_extended)
            remaining -= num_extended
        num_full_packs, remainder = divmod(remaining, capacity // length)
        push_packs((length,) * (capacity // length), num_full_packs)
        push_packs((length,) * remainder, 1)

    pattern_counts: Counter[PackingPattern] = Counter()
    for _, pattern, count in sorted(pack_heap, reverse=True):
        pattern_counts[pattern] += count
    return pattern_counts


def _iter_placements(
    pattern_counts: Mapping[PackingPattern, int], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range for each pattern and length. A pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0), strict=False)
    )
    first_sequence = 0
    for pattern, num_sequences in pattern_counts.items():
        offset = 0
        for length, occurrences in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += occurrences * num_sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, num_sequences, offset
            offset += occurrences * length
        first_sequence += num_sequences


def _build_pieces_batch(
    doc_ids: pa.Array, encoded_docs: list[np.ndarray], end_id: int, capacity: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    token_ids = np.concatenate(
        [part for text_ids in encoded_docs for part in (text_ids, end_token)],
        dtype=TOKEN_ID_DTYPE,
    )
    doc_tokens = np.array([len(text_ids) + 1 for text_ids in encoded_docs])
    doc_token_offsets = np.append(0, np.cumsum(doc_tokens))
    doc_piece_offsets = np.append(0, np.cumsum(-(-doc_tokens // capacity)))
    doc_indices = offsets_to_segment_ids(doc_piece_offsets)
    starts = (np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]) * capacity
    piece_token_offsets = np.append(
        doc_token_offsets[doc_indices] + starts, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(piece_token_offsets),
            "ids": to_binary_array(token_ids, piece_token_offsets),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )
