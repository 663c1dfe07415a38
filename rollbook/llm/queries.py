"""Queries that run each corpus operator on the full tables of a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding)
and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    crc32,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    to_json,
    when,
)

from rollbook.llm import (
    language,
    language_model,
    mixing,
    packing,
    quality_model,
    quality_rules,
    search,
    sharding,
    simhash,
)
from rollbook.llm.clustering import centroids
from rollbook.llm.privacy.surrogates import replace_personal_data
from rollbook.llm.tokenization import alignment, bpe
from rollbook.llm.tokenization.pieces import load_piece_encoder
from rollbook.operators.sizing import repartition_if_small
from rollbook.outputs.scratch import materialize
from rollbook.sources.inputs import get_table_path

logger = logging.getLogger(__name__)

NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
VECTOR_SCALE = 64
CLUSTER_SCALE = 1024
CLUSTERING_PARAMS = {"dimensions": 64, "k": 8, "rounds": 10, "seed": 3}

# The grades of the quality classifier, from worst to best.
GRADES = ("toxic", "junk", "clean")

SURROGATE_KEY_CONFIG = "spark.rollbook.surrogates.secret"
# This key is public, so its surrogates are open to dictionary attacks. Set your own before sharing a corpus.
DEMO_SURROGATE_KEY = "public trial key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def get_surrogate_key(spark: SparkSession) -> str:
    if (key := spark.conf.get(SURROGATE_KEY_CONFIG, None)) is not None:
        return key
    logger.warning(
        "%s is not set, so surrogates are made with a public key", SURROGATE_KEY_CONFIG
    )
    return DEMO_SURROGATE_KEY


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, the one of ``num_folds`` excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, contiguous in ``doc_id``, and add text checksums.

    A null text gets the checksum of the empty string, which is 0.
    """
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    checksums_df = read_corpus_table(spark, data_dir).select(
        "doc_id", sharding.stored_bytes().alias("size"), checksum
    )
    # Materialise first: computing the range boundaries takes an extra pass that would otherwise rescan all texts.
    return sharding.assign_shards(
        materialize(checksums_df), NUM_SHARDS, size=col("size")
    ).select(
        *checksums_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, by quantised inner product, of each embedding whose id is divisible by 20."""
    terms = search.quantize_to_sparse(col("embedding"), VECTOR_SCALE).alias("terms")
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), terms
    )
    queries_df = vectors_df.filter(col("id") % QUERY_ID_STEP == 0)
    return search.top_k(queries_df, vectors_df, NUM_NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade on the ``GRADES`` scale and whether it is more likely clean than not.

    Training excludes the 20% holdout set and labels that are missing a field needed to derive the grade.
    """
    grade = expr(
        "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 AND toxic = 0 THEN 2 END"
    )
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out(5))
        .select("doc_id", grade.alias("grade"))
    )
    docs_df = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out(5).alias("held_out"), "text"
    )
    model = quality_model.fit_quality_model(docs_df, labels_df, len(GRADES))
    return quality_model.grade_documents(repartition_if_small(docs_df), model).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on two thirds of the documents."""
    docs_df = repartition_if_small(
        read_corpus_table(spark, data_dir).select(
            "doc_id", held_out(3).alias("held_out"), "text", "lang"
        )
    )
    prototypes = language.fit_language_prototypes(docs_df.filter("NOT held_out"))
    return language.identify_languages(docs_df, prototypes).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.split_documents(
        repartition_if_small(read_corpus_table(spark, data_dir))
    )
    checksums_df = pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words the default mix samples from each document, including repeats, and its source's target.

    The output has one row per input row, even when ids are null or duplicated.
    """
    docs_df = repartition_if_small(read_corpus_table(spark, data_dir))
    row_id = monotonically_increasing_id().alias("serial")
    sizes_df = materialize(
        docs_df.select(row_id, "doc_id", "source", mixing.word_count().alias("size"))
    )
    resampled_df = mixing.resample_documents(
        sizes_df, mixing.plan_mix(sizes_df, size=col("size")), list_undrawn=True
    )
    sampled_words = col("size") * count("copy")
    return (
        resampled_df.groupBy("serial", "doc_id", "size", "source_size", "target")
        .agg(sampled_words.alias("taken"))
        .drop("serial")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and return the text and the surrogates used."""
    docs_df = repartition_if_small(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text"
    )
    return replace_personal_data(docs_df, get_surrogate_key(spark)).withColumn(
        "n_replaced", size("surrogates")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    components_df = simhash.near_duplicates(
        repartition_if_small(read_corpus_table(spark, data_dir))
    )
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents, and under their counts."""
    scores_df = language_model.score_documents(
        repartition_if_small(read_corpus_table(spark, data_dir)),
        learn_from=~held_out(5),
    )
    return scores_df.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and results under the base and current policies."""
    ledger_df = quality_rules.build_quality_ledger(
        repartition_if_small(read_corpus_table(spark, data_dir))
    )
    base_failed = quality_rules.BASE_POLICY.rejects(col("failures"))
    evaluated_df = quality_rules.apply_policy(ledger_df).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols, *(name for name in ledger_df.columns if name not in leading_cols)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy version and quality rule, the documents and words recovered by removing the rule."""
    return quality_rules.compute_rule_ablations(
        quality_rules.build_quality_ledger(
            repartition_if_small(read_corpus_table(spark, data_dir))
        )
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return bpe.round_trip(docs_df, bpe.load_codec()).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    docs_df = repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ["n_a", "n_b", "n_groups"]
    encoders = bpe.load_codec(match_special_tokens=False), load_piece_encoder()
    aligned_df = alignment.align_texts(
        docs_df, *encoders, outputs=[*count_cols, "links", "groups"]
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = alignment.score_links(
        aligned_df.select("doc_id", *count_cols, "links", digest)
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 8 clusters over 10 iterations, and add distances, inertias and centroid digests."""
    quantized_vector = centroids.quantize_dense_vector(
        col("embedding"), CLUSTER_SCALE
    ).alias("vector")
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantized_vector
    )
    assignments_df, clusters_df = centroids.cluster_vectors(
        vectors_df, **CLUSTERING_PARAMS
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    enriched_df = assignments_df.join(
        broadcast(clusters_df.select("cluster", "cluster_inertia", "inertia", digest)),
        "cluster",
    )
    return enriched_df.select(
        col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )
