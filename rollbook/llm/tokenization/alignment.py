"""Lining up the tokens that two tokenizers, A and B, give the same texts.

That is what carries token labels, losses or a teacher's predictions over to a model with another vocabulary.
The byte offsets at which both tokenizers end a token cut a text into *groups*. The last A and the last B token
of a group are a *link*, and counting links over a corpus tells which A id best stands for each B id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_valid_utf8

from rollbook.llm.batches import struct_array, apply_text_udf
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.tokenization.bpe import CHUNK_BYTES
from rollbook.llm.tokenization.galloping import rank_token_ends
from rollbook.llm.tokenization.merging import pack_pair_keys
from rollbook.llm.tokenization.sequences import TokenSequences
from rollbook.llm.words import factorize, offsets_to_segment_ids
from rollbook.outputs.scratch import materialize

# What an alignment can tell about a text. Token positions count from 0, and a range leaves out its end.
OUTPUT_TYPES = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "group_ends": "array<struct<a: int, b: int>>",
    "overlaps": "array<struct<start: int, end: int>>",
    "links": "array<bigint>",
    "groups": "string",
}

_LINK_STATS_COLUMNS = ("n_links", "n_best", "count_sum")

# What follows an id in ``groups``: within a side, after A's side, after a group, and after a text's last group.
_SEPARATORS = (",", "|", ";", "")


class Encoder(Protocol):
    spellings: pa.Array

    def encode(self, texts: pa.Array) -> TokenSequences: ...


@dataclass(frozen=True)
class Alignment:
    """The alignment of a batch of texts, with one property for each of the ``OUTPUTS``.

    ``ranks`` has, for each B token, the A token that holds its last byte. ``last_b`` are the B tokens for
    which that is A's last byte too.
    """

    a: TokenSequences
    b: TokenSequences
    ranks: np.ndarray
    last_b: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, first: Encoder, second: Encoder) -> Alignment:
        texts = texts.cast(pa.string()).fill_null("")
        spaced = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        a, b = first.encode(spaced), second.encode(spaced)
        (text_a, ends_a), (text_b, ends_b) = a.spell(first.spellings), b.spell(
            second.spellings
        )
        expected = spaced.cast(pa.binary())
        faithful = pc.and_(pc.equal(text_a, expected), pc.equal(text_b, expected))
        if faithful.false_count:
            return cls.of(pc.if_else(faithful, texts, ""), first, second)
        ranks = rank_token_ends(ends_b, b.counts, ends_a, a.counts)
        return cls(a, b, ranks, np.flatnonzero(ends_a[ranks] == ends_b))

    @property
    def n_a(self) -> np.ndarray:
        return self.a.counts

    @property
    def n_b(self) -> np.ndarray:
        return self.b.counts

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds)

    @property
    def ids_a(self) -> pa.Array:
        return self.a.lists()

    @property
    def ids_b(self) -> pa.Array:
        return self.b.lists()

    @property
    def group_ends(self) -> pa.Array:
        """For each group, how many A and B tokens of the text lie in it and before it."""
        owners = offsets_to_segment_ids(self._group_bounds)
        a = self.ranks[self.last_b] + 1 - self.a.bounds[owners]
        b = self.last_b + 1 - self.b.bounds[owners]
        return _position_lists(self._group_bounds, a=a, b=b)

    @property
    def overlaps(self) -> pa.Array:
        """For each B token, the range of the A tokens that share a byte with it."""
        next_start = self.ranks.copy()
        next_start[self.last_b] += 1
        earlier = np.repeat(self.a.bounds[:-1], self.b.counts)
        starts = np.append(0, next_start)[:-1] - earlier
        ends = self.ranks + 1 - earlier
        return _position_lists(self.b.bounds, start=starts, end=ends)

    @property
    def links(self) -> pa.Array:
        """For each group, its last A id times 2**32 plus its last B id."""
        keys = pack_pair_keys(
            self.a.ids[self.ranks[self.last_b]], self.b.ids[self.last_b]
        )
        return TokenSequences(keys, self._group_bounds).lists()

    @property
    def groups(self) -> pa.Array:
        """The ids of all groups as text, like ``a1,a2|b1;a3|b2,b3``."""
        a = self.a
        b = self.b
        last_a = self.ranks[self.last_b]
        last_b = self.last_b
        id_count = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
        decimals = pa.array(np.arange(id_count)).cast(pa.string())
        marked_decimals = pa.concat_arrays(
            [pc.binary_join_element_wise(decimals, mark, "") for mark in _SEPARATORS]
        )
        marked_a, marked_b = a.ids.copy(), b.ids.copy()
        marked_a[last_a] += id_count
        marked_b[last_b] += 2 * id_count
        marked_b[b.bounds[1:][b.counts > 0] - 1] += id_count

        side_sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        )
        is_a = np.repeat(np.tile([True, False], len(last_b)), side_sizes.ravel())
        in_turn = np.empty(len(is_a), np.int32)
        in_turn[np.flatnonzero(is_a)], in_turn[np.flatnonzero(~is_a)] = (
            marked_a,
            marked_b,
        )
        return (
            TokenSequences(in_turn, a.bounds + b.bounds)
            .spell(marked_decimals)[0]
            .view(pa.string())
        )

    @property
    def _group_bounds(self) -> np.ndarray:
        return np.searchsorted(self.last_b, self.b.bounds)


def align_texts(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Encode each whole ``text``, with a space before it, in both ways and add the chosen ``OUTPUTS``.

    A text that is null or empty, or that one tokenizer does not give back byte for byte, has no tokens:
    its counts are 0 and the rest is empty. Invalid UTF-8 is read as U+FFFD. Every row is aligned on its
    own, without a shuffle, and none is added or lost. Columns named like an output are replaced.
    A text of over two megabytes is held whole, with arrays of some 35 times its size.
    """
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)

    def align(texts: pa.Array) -> pa.StructArray:
        alignment = Alignment.of(texts, a, b)
        return struct_array(**{name: getattr(alignment, name) for name in outputs})

    aligned = apply_text_udf(align, schema, size=CHUNK_BYTES).alias("aligned")
    rows = nest_columns(docs, text=make_valid_utf8("text")).select("row", aligned)
    return unnest_columns(rows.select("row", "aligned.*"), *outputs)


def count_links(aligned: DataFrame) -> DataFrame:
    """Per ``link``: ``id_a``, ``id_b``, its ``count`` in all rows, and whether it ``is_best`` for its B id.

    Links that tie for the highest count are all best. One of two linked tokens is a suffix of the other, so
    the result is bounded by the bytes of the two vocabularies, and so is what each task shuffles.
    """
    counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    pairs = counts.selectExpr(
        "link",
        "int(shiftright(link, 32)) AS id_a",
        "int(link & 4294967295) AS id_b",
        "count",
    )
    return pairs.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Put in place of each row's ``links`` how usual they are in the whole table.

    ``n_links`` counts them, ``n_best`` those that are best for their B id, and ``count_sum`` adds up their
    counts; all are 0 without links. Repeated rows count and are rated each time. Columns with the three
    names are replaced, and an empty table stays empty. The rows are stored once, so drop texts beforehand.

    No row is shuffled. The vocabularies bound the table of ``count_links`` whatever the corpus, so it goes to the rows.
    """
    staged = materialize(
        nest_columns(aligned, "links").withColumn(
            "row", col("row").withField("links", lit(0))
        )
    )
    table = (
        count_links(staged)
        .fillna({"link": -1})
        .select("link", "count", "is_best")
        .toArrow()
        .sort_by("link")
    )
    known, counts, is_best = (column.to_numpy() for column in table.columns)

    def rate(lists: pa.Array) -> pa.StructArray:
        links = TokenSequences.of(lists)
        numbers, distinct = factorize(links.ids)
        places = np.searchsorted(known, distinct.to_numpy())

        def per_row(values: np.ndarray) -> np.ndarray:
            return np.diff(
                np.append(0, np.cumsum(values[places][numbers]))[links.bounds]
            )

        return struct_array(
            n_links=links.counts, n_best=per_row(is_best), count_sum=per_row(counts)
        )

    ratings = apply_text_udf(
        rate, ", ".join(f"{name} bigint" for name in _LINK_STATS_COLUMNS), of="links"
    ).alias("ratings")
    return unnest_columns(
        staged.select("row", ratings).select("row", "ratings.*"), *_LINK_STATS_COLUMNS
    ).drop("links")


def _position_lists(bounds: np.ndarray, **positions: np.ndarray) -> pa.ListArray:
    entries = struct_array(
        **{name: values.astype(np.int32) for name, values in positions.items()}
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries)
