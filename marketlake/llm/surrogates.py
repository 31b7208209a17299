"""Pseudonymize personal data with keyed surrogates, using DataFrame functions only.

A surrogate is derived from the key, the identity and an attempt number, so all mentions of an
entity get the same one without a lookup. The attempt is 0 unless that causes a collision. Only
those overrides are joined back, and as long as they are few, the texts are not shuffled.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline_outer,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from marketlake.llm.personal_data import (
    GIVEN_NAME,
    let,
    may_hold_personal_data,
    parse_mentions,
)
from marketlake.llm.surrogate_values import format_like_mention, generate_surrogate
from marketlake.llm.tables import (
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
)
from marketlake.sources.scratch import Materializer, materialize, working_tables


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Replace PII with surrogates and add ``replaced``, the kind of each mention in order.

    Covers email and IP addresses, phone, card, bank account and social security numbers, and
    names. Across ``docs``, each identity maps to one surrogate regardless of formatting, and two
    identities never share one. No surrogate equals a real value in the corpus, except that given
    names are permuted among themselves. Anyone who knows ``key`` can test guesses of the original
    values, and the key is visible in query plans.

    Null texts and texts without mentions are unchanged and get an empty ``replaced``. Texts are
    never truncated, and duplicate rows get the same result. If identities collide on a surrogate,
    the one that sorts first keeps it. Empty input produces empty output.
    """
    text = col(text_col)
    with working_tables() as store:
        candidate_docs = docs.filter(may_hold_personal_data(text))
        mention_fields = inline_outer(parse_mentions(text)["mentions"])
        all_mentions = candidate_docs.select(
            xxhash64(text).alias("digest"), mention_fields
        )
        mentions = store(
            all_mentions.filter(col("kind") != GIVEN_NAME).drop("text").distinct()
        )
        retried = _resolve_collisions(
            store(mentions.select("kind", "identity").distinct()), key, store
        )
        entry = struct(_entity_key(col("kind"), col("identity")), "attempt")
        overrides = materialize(
            mentions.join(broadcast_if_small(retried), ["kind", "identity"])
            .groupBy("digest")
            .agg(map_from_entries(collect_list(entry)).alias("attempts"))
        )

    digest_col = unique_column_name(docs, "digest")
    attempts_col = unique_column_name(docs, "attempts")
    num_entries = overrides.agg(F.sum(size("attempts"))).first()[0] or 0
    overrides = broadcast_if_small(
        overrides.toDF(digest_col, attempts_col), num_entries
    )
    docs = docs.join(overrides, xxhash64(text) == col(digest_col), "left")
    rewritten = when(
        may_hold_personal_data(text),
        let(
            parse_mentions(text),
            lambda parsed: _replace_mentions(parsed, col(attempts_col), key, text_col),
        ),
    ).otherwise(
        struct(text.alias(text_col), array().cast("array<string>").alias("replaced"))
    )
    return with_struct_fields(docs, rewritten).drop(digest_col, attempts_col)


def _entity_key(kind: Column, identity: Column) -> Column:
    return concat_ws(":", kind, identity)


def _resolve_collisions(
    entities: DataFrame, key: str, store: Materializer
) -> DataFrame:
    """Return entities whose initial surrogate collides, with their first successful ``attempt``.

    A candidate is rejected if it matches a real value, a surrogate assigned in an earlier attempt,
    or the candidate of an identity that sorts first.
    """
    reserved = entities.select("kind", col("identity").alias("value"))
    pending, resolved = entities, []
    collision_window = Window.partitionBy("kind", "value").orderBy(
        asc_nulls_first("identity")
    )
    for attempt in count():
        surrogate = generate_surrogate(key, col("kind"), col("identity"), lit(attempt))
        candidates = pending.withColumn("value", surrogate).unionByName(
            reserved, allowMissingColumns=True
        )
        candidates = candidates.withColumn(
            "won", row_number().over(collision_window) == 1
        )
        results = store(candidates.filter("identity IS NOT NULL"))
        assigned = results.filter("won")
        pending = results.filter("NOT won").select("kind", "identity")
        resolved.append(
            assigned.select("kind", "identity", lit(attempt).alias("attempt"))
        )
        if not pending.count():
            return reduce(DataFrame.union, resolved).filter("attempt > 0")
        reserved = reserved.union(assigned.select("kind", "value"))


def _replace_mentions(
    parsed: Column, attempts: Column, key: str, text_col: str
) -> Column:
    def replace_mention(mention: Column) -> Column:
        kind = mention["kind"]
        identity = mention["identity"]
        attempt = coalesce(
            try_element_at(attempts, _entity_key(kind, identity)), lit(0)
        )
        surrogate = let(
            attempt, lambda attempt: generate_surrogate(key, kind, identity, attempt)
        )
        formatted = let(
            surrogate, lambda surrogate: format_like_mention(mention, surrogate)
        )
        return when(kind.isNull(), mention["text"]).otherwise(formatted)

    mentions = parsed["mentions"]
    segments = zip_with(
        parsed["gaps"],
        transform(mentions, replace_mention),
        lambda a, b: concat_ws("", a, b),
    )
    kinds = array_compact(mentions["kind"])
    return struct(concat_ws("", segments).alias(text_col), kinds.alias("replaced"))
