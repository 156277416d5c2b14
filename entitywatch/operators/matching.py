"""Candidate pairs of current entities that may be the same real-world person or organization.

Blocking: entities are grouped by a normalized email, by normalized name
within a type, and by phone digits, and again by email with last name, email
with name, and phone with last name, so that real duplicates behind a shared
placeholder meet each other. For names that differ in one letter there are
blocks of email or phone with the name less any one of its letters. Each member
of a block is paired with
the block's anchor (its smallest id) rather than with every other member,
so the pairs grow linearly with the entities even when one block (a
placeholder email) holds a large share of them; chains through anchors
link the whole block, as in the duplicate clusters. Each pair is scored
on name similarity and agreeing emails, phones and last names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.text import normalize_name

WEIGHTS = {"name": 0.4, "email": 0.3, "phone": 0.2, "last_name": 0.1}


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def match_features(entities: DataFrame) -> DataFrame:
    """One row per id with the normalized attributes that blocking and scoring compare."""
    last = F.coalesce(_blank_to_null(F.col("user_lastName")), _blank_to_null(F.col("person_lastName")))
    phone = F.regexp_replace(F.col("user_phoneNumber"), r"\D", "")
    return entities.select(
        F.col("Key").alias("id"),
        "entityType",
        normalize_name(F.col("name")).alias("name_key"),
        F.lower(F.trim(_blank_to_null(F.col("user_email")))).alias("email_key"),
        _blank_to_null(phone).alias("phone_key"),
        F.lower(F.trim(last)).alias("last_key"),
        F.filter(F.col("codes"), lambda c: c != "").alias("codes"),
    )


def candidate_pairs(features: DataFrame) -> DataFrame:
    """``id_a < id_b`` pairs linked through a shared block, with the blocks that linked them."""
    name = _blank_to_null(F.col("name_key"))

    def block(kind: str, *parts: Column) -> Column:
        """A block of all parts; NULL when one of them is missing."""
        held = F.lit(True)
        for part in parts:
            held = held & part.isNotNull()
        return F.struct(F.lit(kind).alias("kind"), F.when(held, F.to_json(F.array(*parts))).alias("block"))

    email, phone, last = F.col("email_key"), F.col("phone_key"), F.col("last_key")
    kinds = F.array(
        block("email", email),
        block("email", email, last),
        block("email", email, name, F.lit("name")),
        block("name", F.coalesce("entityType", F.lit("")), name),
        block("phone", phone),
        block("phone", phone, last),
    )
    letters = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def nearly_named(kind: str, part: Column) -> Column:
        """A block for the name without each of its letters, which names that differ in one letter share."""
        shorter = F.transform(letters, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
        each = F.transform(F.array_distinct(shorter), lambda s: block(kind, part, s, F.lit("less")))
        return F.when(part.isNotNull() & name.isNotNull(), each).otherwise(F.array().cast("array<struct<kind:string,block:string>>"))

    kinds = F.concat(kinds, nearly_named("email", email), nearly_named("phone", phone))
    blocks = features.select("id", F.explode(kinds).alias("b")).select("id", "b.kind", "b.block")
    blocks = blocks.where(F.col("block").isNotNull()).distinct()
    anchors = blocks.groupBy("kind", "block").agg(F.min("id").alias("anchor"))
    pairs = blocks.join(anchors, ["kind", "block"]).where(F.col("id") != F.col("anchor"))
    return pairs.groupBy(F.least("id", "anchor").alias("id_a"), F.greatest("id", "anchor").alias("id_b")).agg(
        F.array_sort(F.collect_set("kind")).alias("matched_on")
    )


def score_pairs(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Similarity features and a weighted score in [0, 1] for each candidate pair."""
    a = features.select(*[F.col(c).alias(f"{c}_a") for c in features.columns])
    b = features.select(*[F.col(c).alias(f"{c}_b") for c in features.columns])
    joined = pairs.join(a, "id_a").join(b, "id_b")
    longest = F.greatest(F.length("name_key_a"), F.length("name_key_b"))
    name_sim = F.when(longest > 0, 1 - F.levenshtein("name_key_a", "name_key_b") / longest).otherwise(F.lit(0.0))
    name_sim = F.coalesce(name_sim, F.lit(0.0))

    def agree(c: str) -> Column:
        return F.coalesce(F.col(f"{c}_a") == F.col(f"{c}_b"), F.lit(False))

    score = (
        F.lit(WEIGHTS["name"]) * name_sim
        + F.lit(WEIGHTS["email"]) * agree("email_key").cast("double")
        + F.lit(WEIGHTS["phone"]) * agree("phone_key").cast("double")
        + F.lit(WEIGHTS["last_name"]) * agree("last_key").cast("double")
    )
    return joined.select(
        "id_a",
        "id_b",
        F.col("entityType_a"),
        F.col("entityType_b"),
        "matched_on",
        name_sim.alias("name_similarity"),
        agree("email_key").alias("email_match"),
        agree("phone_key").alias("phone_match"),
        (F.size(F.array_intersect("codes_a", "codes_b")) > 0).alias("shares_code"),
        score.alias("score"),
    )
