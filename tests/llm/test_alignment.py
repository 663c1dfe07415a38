from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm.queries import token_alignments
from rollbook.llm.tokenization.alignment import (
    OUTPUT_TYPES,
    Alignment,
    align_texts,
    count_links,
    score_links,
)
from rollbook.llm.tokenization.bpe import load_codec
from rollbook.llm.tokenization.galloping import galloping_search
from rollbook.llm.tokenization.pieces import load_piece_encoder
from rollbook.llm.tokens import read_tokenizer_json
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    documents,
    are_extra_columns_preserved,
    generate_prose,
    sha256,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def encoders():
    return load_codec(match_special_tokens=False), load_piece_encoder()


@pytest.fixture(scope="module")
def plain_alignment(encoders):
    """Return a reference aligner that computes all outputs for one text by encoding it whole with both tokenizer libraries."""
    bpe_tokenizer = Tokenizer.from_str(read_tokenizer_json())
    sp_processor = encoders[1].processor
    bpe_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = sp_processor.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_processor.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> dict:
        encoded, ids_b = bpe_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ), sp_processor.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, ids_b)) != f" {text}".encode():
            encoded, ids_b = bpe_tokenizer.encode(""), []
        ids_a = encoded.ids
        ends_a = list(accumulate(map(len, encoded.tokens)))
        ends_b = list(accumulate(len(piece_to_bytes(piece_id)) for piece_id in ids_b))
        group_ends = [
            (bisect_right(ends_a, end), bisect_right(ends_b, end))
            for end in sorted({*ends_a} & {*ends_b})
        ]
        groups = [
            (ids_a[start[0] : end[0]], ids_b[start[1] : end[1]])
            for start, end in pairwise([(0, 0), *group_ends])
        ]
        overlaps = [
            (bisect_right(ends_a, low), bisect_left(ends_a, high) + 1)
            for low, high in pairwise([0, *ends_b])
        ]
        return {
            "n_a": len(ids_a),
            "n_b": len(ids_b),
            "n_groups": len(groups),
            "ids_a": ids_a,
            "ids_b": ids_b,
            "group_ends": [{"a": end_a, "b": end_b} for end_a, end_b in group_ends],
            "overlaps": [{"start": start, "end": end} for start, end in overlaps],
            "links": [group_a[-1] * 2**32 + group_b[-1] for group_a, group_b in groups],
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        }

    return align


def reference_ratings(link_lists: list[list[int]]) -> list[tuple[int, int, int]]:
    counts = Counter(link for links in link_lists for link in links)
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    return [
        (
            len(links),
            sum(counts[link] == max_counts[link % 2**32] for link in links),
            sum(map(counts.get, links)),
        )
        for links in link_lists
    ]


@pytest.mark.parametrize(
    ("needles", "values"),
    [(0, 5), (1, 1), (3, 100_000), (5000, 5000), (64, 65), (1000, 7)],
)
def test_galloping_search_matches_binary_search(needles, values):
    rng = np.random.default_rng(0)
    haystack = np.cumsum(rng.integers(1, 5, values))
    targets = np.sort(rng.integers(0, haystack[-1] + 1, needles))
    assert (
        galloping_search(targets, haystack).tolist()
        == np.searchsorted(haystack, targets).tolist()
    )


def test_batch_alignment_matches_per_text_reference_whichever_side_is_shorter(
    encoders, plain_alignment
):
    texts = generate_edge_case_texts(4000)
    batch = Alignment.of(pa.array(texts), *encoders)
    expected = list(map(plain_alignment, texts))
    assert set(np.sign(batch.n_a - batch.n_b)) == {-1, 0, 1}
    assert (
        pa.table({name: getattr(batch, name) for name in OUTPUT_TYPES}).to_pylist()
        == expected
    )


def test_token_alignments_query_matches_reference(spark, tables, plain_alignment):
    docs = read_parquet_rows(tables)
    alignments = [plain_alignment(doc["text"]) for doc in docs]
    expected = [
        (
            doc["doc_id"],
            alignment["n_a"],
            alignment["n_b"],
            alignment["n_groups"],
            *scores,
            sha256(alignment["groups"]),
        )
        for doc, alignment, scores in zip(
            docs,
            alignments,
            reference_ratings([alignment["links"] for alignment in alignments]),
            strict=True,
        )
    ]
    assert collect_sorted_tuples(token_alignments(spark, tables)) == sorted(expected)


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, encoders, plain_alignment, as_if_huge
):
    texts = [*EDGE_CASE_TEXTS, "a▁mark is lost", "<|endoftext|> <s>"]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    aligned_df = align_texts(
        add_conflicting_columns(
            documents(spark, rows), "links", "aligned", "n_best", "link"
        ),
        *encoders,
    )
    actual = collect_dicts(aligned_df)
    expected = {text: plain_alignment(text) for text in texts}
    assert len(actual) == len(rows) and are_extra_columns_preserved(actual)
    assert all(
        {name: row[name] for name in OUTPUT_TYPES} == expected[row["text"]]
        for row in actual
    )
    assert expected["a▁mark is lost"] == expected[None] == expected[""]

    scored_rows = collect_dicts(score_links(aligned_df))
    expected_scores = dict(
        zip(
            rows,
            reference_ratings([expected[text]["links"] for _, text in rows]),
            strict=True,
        )
    )
    assert len(scored_rows) == len(rows) and are_extra_columns_preserved(scored_rows)
    for row in scored_rows:
        assert (row["n_links"], row["n_best"], row["count_sum"]) == expected_scores[
            row["doc_id"], row["text"]
        ]


def test_multi_megabyte_text_alignment_matches_concatenated_chunks(
    spark, encoders, plain_alignment
):
    chunk = generate_prose(3, 2000)
    (row,) = collect_dicts(
        align_texts(
            documents(spark, [(1, " ".join([chunk] * 250))]),
            *encoders,
            outputs=["groups"],
        )
    )
    assert row["groups"] == ";".join([plain_alignment(chunk)["groups"]] * 250)


def test_tied_links_are_all_marked_best(spark):
    pairs = [[(1, 7), (1, 7), (2, 7)], [(2, 7), (3, 7), (3, 8)]]
    links_df = create_local_df(
        spark,
        [([a * 2**32 + b for a, b in row],) for row in pairs],
        "links array<bigint>",
    )
    expected = [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)]
    assert collect_sorted_tuples(count_links(links_df).drop("link")) == expected


def test_score_links_does_not_shuffle_rows(spark):
    link_lists = [[7, 7, 2**32 + 7], [], None, [2**32 + 7, 7, 8], [7, 7, 2**32 + 7]]
    scored_df = score_links(
        create_local_df(
            spark, enumerate(link_lists), "ratings int, links array<bigint>"
        )
    )
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    expected = reference_ratings([links or [] for links in link_lists])
    assert collect_sorted_tuples(scored_df) == [
        (row_id, *scores) for row_id, scores in enumerate(expected)
    ]


def test_texts_without_tokens_have_zero_counts_and_empty_digest(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "▁")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(token_alignments(spark, str(tmp_path))) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]


def test_empty_input_returns_empty_output(spark, encoders):
    assert (
        collect_dicts(score_links(align_texts(documents(spark, []), *encoders))) == []
    )
