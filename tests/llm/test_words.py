from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.batches import iter_chunk_slices, map_text_batches, rebatch_by_key
from rollbook.llm.words import WordBuffer
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aB \n\t\x0b\x00é\xa0😀", max_size=12), min_size=1, max_size=6
)


@settings(derandomize=True, deadline=None)
@given(TEXTS, st.booleans())
def test_word_splitting_matches_regex_reference(texts, lower):
    words = WordBuffer.of(pa.array(["sliced off", *texts], pa.string())[1:], lower)
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in split_words(text, lower)
    ]
    assert list(zip(words.owners, words.strings().to_pylist(), strict=True)) == expected


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    values = pa.array(["ab", None, "c" * 100, "d", "", "e"])
    assert list(iter_chunk_slices(values, size=10, row_bytes=1)) == [
        slice(0, 3),
        slice(3, 6),
    ]
    assert list(iter_chunk_slices(values[:0])) == []


def test_rebatch_keeps_equal_keys_in_same_batch():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    groups = [
        matrix[0].tolist()
        for matrix in rebatch_by_key(pa.table({"key": np.array(keys)}).to_batches(3), 2)
    ]
    assert [group for group in groups if group] == [[1, 1], [2, 2, 2, 2, 2, 3], [4, 4]]


def test_text_batches_are_limited_to_a_few_megabytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    assert (
        2**20
        < max(
            size
            for (size,) in map_text_batches(
                texts, get_batch_sizes, "bytes bigint"
            ).collect()
        )
        < 5 * 2**20
    )
