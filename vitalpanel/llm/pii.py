"""Replace personal data (PII) with surrogates, using only built-in Spark functions.

Mentions are normalized to entities, each entity is assigned one surrogate across the corpus, and
the texts are rebuilt with those surrogates. Intermediate tables in the shared directory contain the
original values and query plans contain the key, so treat both as being as sensitive as the raw
corpus.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitalpanel.llm import pii_patterns as patterns
from vitalpanel.llm import surrogates
from vitalpanel.llm.common.tables import salted_join, materialize, join_results

_ENTITY_KEY = ("kind", "identity")
_ATTEMPTS_PER_RETRY = 8
_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(docs: DataFrame, key: str, report: bool = True) -> DataFrame:
    """Replace names, e-mail and IP addresses, secrets, and phone, card, account and SSN numbers.

    Surrogates preserve the original's kind, format, script and, for names, gender, and have valid
    check digits. All mentions of an entity get the same surrogate, including standalone surnames
    and differently punctuated numbers. Surrogates are unique per entity and never collide with a
    real entity in the corpus. They are deterministic for a given corpus and ``key``. Names are
    detected in Latin, Cyrillic and Greek script by a title or a common given name.

    Returns every input row with its updated ``text``. If ``report`` is set, also adds
    ``replacements``: the kind and surrogate of each mention, in order. Texts without mentions,
    including null and empty ones, are unchanged. Rows with a null or duplicate id are processed
    normally.
    """
    mentions = materialize(_extract_mentions(docs))
    entities = materialize(mentions.groupBy(*_ENTITY_KEY).agg(count("*").alias("size")))
    formatted = surrogates.apply_original_format(
        *map(col, ("value", "kind", "identity", "surrogate"))
    )
    edit = struct("position", "lead", "kind", formatted.alias("surrogate"))
    edits = (
        salted_join(mentions, _assign_surrogates(entities, key), _ENTITY_KEY)
        .groupBy(*_row_key())
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    return join_results(
        docs, edits, _row_key(), partial(_result_columns, report=report)
    )


def _row_key() -> dict[str, Column]:
    """Return a join key that distinguishes texts and spreads duplicate texts across tasks."""
    return {"row_id": xxhash64("doc_id"), "version": xxhash64("text")}


def _extract_mentions(docs: DataFrame) -> DataFrame:
    text, names, mention, kind = map(col, ("text", "names", "mention", "kind"))
    key_columns = [column.alias(name) for name, column in _row_key().items()]
    matches = regexp_extract_all(text, patterns.mention_pattern(names), 0)
    return (
        docs.select(
            *key_columns, text, patterns.extract_name_parts(text).alias("names")
        )
        .select(*_row_key(), names, posexplode(matches).alias("position", "mention"))
        .withColumn("kind", patterns.classify_mention(mention, names))
        .withColumn("lead", patterns.extract_prefix(mention, kind))
        .withColumn("value", substr(mention, length("lead") + 1))
        .withColumn("identity", patterns.normalize_entity(col("value"), kind))
        .drop("names", "mention")
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a unique ``surrogate`` that does not collide with any real entity.

    When several entities generate the same candidate, a deterministic tie-break picks one of them.
    Only entities that are still unassigned are retried.
    """
    kind, identity, attempt = map(col, ("kind", "identity", "attempt"))
    candidate = surrogates.generate_surrogate(identity, kind, attempt, col("seed"))
    reserved = entities.select(
        surrogates.normalize_identity(identity, kind).alias("surrogate")
    )
    pending = entities
    n_pending = entities.count()
    attempts = range(1)
    assigned = []
    while n_pending or not assigned:
        candidates = (
            pending.withColumn("attempt", explode(lit(list(attempts))))
            .withColumn("seed", surrogates.derive_seed(key, kind, identity, attempt))
            .withColumn("surrogate", candidate)
        )
        accepted = (
            candidates.groupBy("surrogate")
            .agg(F.min(struct(attempt, *entities.columns)).alias("first"))
            .join(reserved.hint("merge"), "surrogate", "left_anti")
            .select("first.*", "surrogate")
        )
        by_entity = accepted.groupBy(*entities.columns)
        assigned.append(
            materialize(by_entity.agg(min_by("surrogate", attempt).alias("surrogate")))
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = pending.join(
            assigned[-1].hint("merge"), list(_ENTITY_KEY), "left_anti"
        )
        n_pending -= assigned[-1].count()
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_RETRY)
    return reduce(DataFrame.union, assigned)


def _result_columns(found: Column, report: bool) -> dict[str, Column]:
    text, edits = col("text"), found["edits"]
    segments = split(text, patterns.mention_pattern(patterns.extract_name_parts(text)))
    parts = zip_with(
        segments, edits, lambda seg, e: concat_ws("", seg, e.lead, e.surrogate)
    )
    replacements = transform(edits, lambda edit: struct(edit.kind, edit.surrogate))
    return {
        "text": when(found.isNull(), text).otherwise(array_join(parts, "")),
        **(
            {"replacements": coalesce(replacements.cast(_REPLACEMENTS_TYPE), array())}
            if report
            else {}
        ),
    }
