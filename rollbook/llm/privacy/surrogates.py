"""One surrogate per entity across a corpus, and the texts rewritten with them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rollbook.llm.privacy.detection import (
    NAME_KIND,
    split_at_mentions,
    normalize_entity,
    may_contain_mentions,
    is_confident_match,
    classify_mention,
    parse_mention,
)
from rollbook.llm.privacy.invention import (
    generate_surrogate,
    substitute_initial,
    match_mention_format,
)
from rollbook.llm.privacy.persons import infer_gender_from_title
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.operators.columns import with_pushdown_barrier
from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize, staging_scope

_MAX_ATTEMPTS = 64
_SURROGATES_SCHEMA = "array<struct<kind: string, value: string>>"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` with surrogates for names and for the addresses, numbers and secrets of ``detection.PATTERNS``.

    All mentions of an entity, in any document and any spelling, get the same surrogate in the mention's
    own format; see ``assign_surrogates``. The new column ``surrogates`` lists the ``kind`` and ``value``
    of each replacement in order, and replaces a column of that name. It holds nothing of the originals.

    Texts without a mention, null and empty ones included, pass unchanged and are never shuffled. Every
    row is rewritten on its own, whatever its id; none is added or lost. The time is linear in a text's length.
    The originals and their surrogates lie in the shared folder only while this function runs.
    """
    rows = nest_columns(docs, "text")
    with staging_scope(docs.sparkSession) as keep:
        rewritten = keep(
            _replace_mentions(rows.filter(may_contain_mentions(col("text"))), key)
        )
    untouched = rows.filter(~may_contain_mentions(col("text"))).withColumn(
        "surrogates", array().cast(_SURROGATES_SCHEMA)
    )
    return unnest_columns(untouched.unionByName(rewritten), "text", "surrogates")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` per distinct ``kind`` and ``entity``, unlike any other and unlike any real entity.

    Each entity proposes a candidate that depends only on ``key`` and itself. Candidates that are real,
    taken or contain the entity are refused, the smallest entity wins a contested one, and the others propose
    their next. So, collisions apart, an entity has the same surrogate in every corpus that is run with one key.
    An optional column ``gender`` marks given names; where mentions disagree, it is female.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    gender = F.min(
        "gender" if "gender" in entities.columns else lit(None).cast("string")
    ).alias("gender")
    waiting = materialize(entities.groupBy("kind", "entity").agg(gender))
    real = waiting.drop("gender")
    table = real.withColumn("surrogate", col("entity")).limit(0)
    left = waiting.count()
    for attempt in range(_MAX_ATTEMPTS):
        if not left:
            return table
        seeded = waiting.withColumn(
            "seed", _keyed_hash(key, concat_ws(" ", lit(attempt), "kind", "entity"))
        )
        candidate = generate_surrogate(
            col("kind"), col("entity"), col("gender"), col("seed"), attempt
        )
        proposals = materialize(
            seeded.select("kind", "entity", "gender", candidate.alias("surrogate"))
        )
        concealing = proposals.filter(~col("surrogate").contains(col("entity")))
        free = concealing.join(
            table.select("kind", "surrogate").union(real),
            ["kind", "surrogate"],
            "left_anti",
        )
        won = materialize(
            free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        table = table.unionByName(won)
        waiting = proposals.join(won, ["kind", "entity"], "left_anti")
        left = left - won.count()
    raise RuntimeError(
        f"{left} entities found no free surrogate: nearly all values of their kind are in use"
    )


def _replace_mentions(affected: DataFrame, key: str) -> DataFrame:
    cut = affected.select(
        monotonically_increasing_id().alias("serial"),
        col("row").withField("text", lit("")).alias("row"),
        split_at_mentions(col("text")).alias("cut"),
    )
    staged = materialize(cut).select("serial", "row", "cut.*")
    parts = materialize(_flag_repeated_names(_explode_mention_parts(staged)))

    body = col("body")
    kind = col("kind")
    is_private = col("is_private")
    is_initial = (kind == NAME_KIND) & body.rlike(r"^\p{Lu}$")
    table = SideTable.measure(
        assign_surrogates(parts.filter(is_private & ~is_initial), key)
    )
    replaced = when(is_initial, substitute_initial(body, key)).otherwise(
        match_mention_format(kind, col("surrogate"), body)
    )
    value = concat("lead", when(is_private, replaced).otherwise(body)).alias("value")
    replacements = (
        table.join_to(parts, ["kind", "entity"], spread_by="serial")
        .select(
            "serial", "position", "part", when(is_private, kind).alias("kind"), value
        )
        .repartition("serial")
        .groupBy("serial", "position", "kind")
        .agg(array_join(_collect_sorted("part", "value")["value"], "").alias("value"))
        .groupBy("serial")
        .agg(_collect_sorted("position", "kind", "value").alias("new"))
    )
    pieces = zip_with("gaps", "new.value", lambda gap, new: concat_ws("", gap, new))
    listed = transform(
        F.filter("new", lambda new: new["kind"].isNotNull()),
        lambda new: new.dropFields("position"),
    )
    return (
        staged.join(replacements, "serial", "left")
        .withColumn("new", coalesce("new", array()))
        .select("row", array_join(pieces, "").alias("text"), listed.alias("surrogates"))
    )


def _explode_mention_parts(staged: DataFrame) -> DataFrame:
    """One row per entity of each possible mention, which is its ``lead`` followed by its ``body``."""
    mention = col("found.mentions")
    kind = col("kind")
    found = staged.select(
        "serial", posexplode(arrays_zip("mentions", "gaps")).alias("position", "found")
    )
    classed = found.filter(mention.isNotNull()).select(
        "*", with_pushdown_barrier(kind=classify_mention(mention))
    )
    judged = with_pushdown_barrier(
        is_private=is_confident_match(mention, kind, col("found.gaps")),
        parts=parse_mention(mention, kind),
    )
    is_given_name = (col("part") == 0) & (size("parts") > 1)
    return materialize(
        classed.select("serial", "position", "kind", judged)
        .select("*", posexplode("parts").alias("part", "words"))
        .select("*", "words.*")
        .withColumn("entity", normalize_entity(col("body"), kind))
        .withColumn("gender", when(is_given_name, infer_gender_from_title(col("lead"))))
        .drop("parts", "words")
    )


def _flag_repeated_names(parts: DataFrame) -> DataFrame:
    """A lone word is private too if it is part of a name elsewhere in the same text."""
    return parts.withColumn(
        "is_private",
        F.max("is_private").over(Window.partitionBy("serial", "kind", "entity")),
    )


def _collect_sorted(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _keyed_hash(key: str, message: Column) -> Column:
    """Nested SHA-256 under two keys derived from ``key``. Those show in query plans, so guard the event logs."""
    inner, outer = (
        lit(hashlib.sha256(f"{role} {key}".encode()).hexdigest())
        for role in ("inner", "outer")
    )
    return sha2(concat(outer, sha2(concat(inner, message), 256)), 256)
