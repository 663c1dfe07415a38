"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymise, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, so their results can be persisted and read back as the next ``docs``.
Empty input gives empty output, and columns outside the ``documents`` schema pass through regardless of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from rollbook.llm import mixing, packing, quality_rules, simhash
from rollbook.llm.privacy.surrogates import replace_personal_data
from rollbook.llm.queries import read_corpus_table, get_surrogate_key
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.operators.sizing import repartition_if_small
from rollbook.outputs.scratch import staging_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return quality_rules.filter_by_policy(repartition_if_small(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Rows with a null id are all kept."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and update ``n_chars``. Rows without personal data are unchanged."""
    pseudonymised_df = replace_personal_data(
        nest_columns(repartition_if_small(docs), "text"), get_surrogate_key(spark)
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("row.n_chars"))
    return unnest_columns(pseudonymised_df, "text", n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Copies keep the original document id."""
    return unnest_columns(
        mixing.resample_documents(
            nest_columns(docs, "doc_id", "source"), mixing.plan_mix(docs)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences of 1024 tokens.

    A null text yields only an end-of-text token. Returns one row per segment, with its token ids and their
    checksum; ``packing.assemble_sequences`` concatenates and pads the segments.
    """
    return packing.pack_documents(repartition_if_small(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", pseudonymise),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next.

    Only the final result is retained in the shared directory, because intermediate results still contain
    personal data.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with staging_scope(spark) as persist_result:
        for _, stage in intermediate_stages:
            with staging_scope(spark) as persist_intermediate:
                docs = persist_intermediate(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
