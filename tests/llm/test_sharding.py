from __future__ import annotations

import random
import zlib
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, crc32, spark_partition_id

from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    are_extra_columns_preserved,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    crosscheck_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def test_stored_documents_get_balanced_contiguous_shards(spark, tables, as_if_huge):
    rows = collect_dicts(document_shards(spark, tables))
    assignments = [
        {name: row[name] for name in ("doc_id", "size", "shard", "slot")}
        for row in rows
    ]
    assert_same_rows(assignments, crosscheck_rows("shard_places", tables))

    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
    assert max(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) for shard in range(16)
    ) < max(row["size"] for row in rows)
    checksums = {
        doc["doc_id"]: zlib.crc32(doc["text"].encode())
        for doc in read_parquet_rows(tables)
    }
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == checksums


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(
        spark,
        [(None, "é"), (1, None), (2, ""), (3, "ab"), (3, "ab"), (4, "x" * 99_988)],
    )
    result = assign_shards(add_conflicting_columns(docs, "SHARD", "slot"), 4)
    assert are_extra_columns_preserved(collect_dicts(result))
    assert collect_sorted_tuples(result.select("doc_id", "size", "shard", "slot")) == [
        (None, 3, 0, 0),
        (1, 1, 0, 1),
        (2, 1, 0, 2),
        (3, 3, 0, 3),
        (3, 3, 0, 4),
        (4, 99_989, 2, 0),
    ]


def test_skewed_sort_key_is_split_across_partitions_in_id_order(spark, as_if_huge):
    duplicates = documents(spark, [(doc_id, "same text") for doc_id in range(900)])
    sharded = assign_shards(duplicates, 2, order=crc32("text"))
    assert collect_sorted_tuples(sharded.select("doc_id", "shard", "slot")) == [
        (doc_id, *divmod(doc_id, 450)) for doc_id in range(900)
    ]
    assert (
        max(
            Counter(
                collect_sorted_tuples(sharded.select(spark_partition_id()))
            ).values()
        )
        < 450
    )


def test_null_or_non_positive_sizes_default_to_one(spark):
    docs = documents(spark, [(1, None), (2, "-4"), (3, "0"), (4, "3")])
    sharded = assign_shards(docs, 2, size=col("text").cast("int")).select(
        "doc_id", "size", "shard", "slot"
    )
    assert collect_sorted_tuples(sharded) == [
        (1, 1, 0, 0),
        (2, 1, 0, 1),
        (3, 1, 0, 2),
        (4, 3, 1, 0),
    ]


def test_empty_input_produces_no_shards(spark):
    assert collect_dicts(assign_shards(documents(spark, []), 4)) == []


def test_write_shards_writes_each_document_once(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(6)]),
        str(tmp_path / "shards"),
        3,
    )
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "shard", "slot", "text"
    )
    assert collect_sorted_tuples(written) == [
        (doc_id // 2, doc_id % 2, f"text {doc_id}") for doc_id in range(6)
    ]


def test_write_shards_respects_custom_sort_order(spark, tmp_path):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(4)])
    write_shards(docs, str(tmp_path / "shards"), 2, order=-col("doc_id"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "shard", "slot", "doc_id"
    )
    assert collect_sorted_tuples(written) == [
        (0, 0, 3),
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 0),
    ]


def test_shards_match_cumulative_byte_offset_reference(spark, tmp_path, as_if_huge):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([None, "", "é" * rng.randrange(300)]))
        for doc_id in rng.sample(range(9999), 400)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    contents = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    total = sum(len(content) + 1 for content in contents.values())
    offset = 0
    slots = Counter()
    expected = []
    for doc_id, content in contents.items():
        size = len(content) + 1
        shard = int((offset + Fraction(size, 2)) / total * 16)
        expected.append(
            (doc_id, size, zlib.crc32(content), "bytes", shard, slots[shard], None)
        )
        offset, slots[shard] = offset + size, slots[shard] + 1
    assert collect_sorted_tuples(document_shards(spark, str(tmp_path))) == expected
