"""Pseudonymise personal data (PII) by replacing it with realistic surrogate values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from skyledger.llm.entities import (
    STANDALONE_NAME_PATTERN,
    MENTION_PATTERN,
    identity,
    parse_mention,
    mentions,
)
from skyledger.llm.stand_ins import (
    derive_seed,
    substitute_given_name,
    generate_surrogate,
    apply_mention_format,
)
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import pushdown_barrier, materialize

# Formats widen on repeated collisions, so only billions of IPv4 addresses can exhaust this limit.
MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, text_column: str = "text"
) -> DataFrame:
    """Replace PII in ``text_column`` with surrogates and add ``n_mentions``, the number replaced.

    ``entities`` detects names, street, email and IP addresses, phone, card, bank account and
    national id numbers, and secrets. Across ``docs``, each entity maps to one unique surrogate
    regardless of spacing or case, and no surrogate equals a real entity. Given names are the
    exception: they are permuted among names of the same script and gender. The same ``key`` yields
    the same surrogates in other corpora, except on collisions; keep it secret. In a text that names
    a person, standalone occurrences of that given name or surname are also replaced.

    Texts without PII, including null and empty ones, are returned unchanged. Duplicate rows are
    kept and get the same text. Other columns pass through; an existing ``n_mentions`` is replaced.
    Only the mentions are shuffled, unless the replacements are too large to broadcast.
    """
    mention_parts = materialize(
        _parts(_extract_distinct_mentions(docs.select(col(text_column).alias("text"))))
    )
    entities = mention_parts.filter(~col("kind").isin("title", "given_name")).select(
        "kind", "identity"
    )
    surrogates = LookupTable(
        assign_surrogates(entities.distinct(), key), ["kind", "identity"]
    )
    replacements = LookupTable(
        _build_replacements(surrogates.join(mention_parts), key), ["digest"]
    )

    joined_df = replacements.join(
        docs.select(_digest(text_column), struct("*").alias("row"))
    )
    original_text = col("row")[text_column]
    new_mentions = split("replacements", "\n")
    segments = transform(
        split(original_text, MENTION_PATTERN),
        lambda s: _replace_standalone_names(s, col("names")),
    )
    joined_df = joined_df.withColumn(
        "stretches", when(col("replacements").isNotNull(), segments)
    )
    rewritten_text = coalesce(
        _interleave_segments(col("stretches.text"), new_mentions), original_text
    )
    mention_count = aggregate(
        "stretches.n_names", array_size(new_mentions), lambda acc, n: acc + n
    )
    mention_count = coalesce(mention_count, lit(0))
    row = (
        col("row")
        .withField(text_column, rewritten_text)
        .withField("n_mentions", mention_count)
    )
    return joined_df.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and ``identity``, unique within its kind.

    A candidate is generated for each entity. It is rejected if it collides with a real identity, a
    previously assigned surrogate, or the candidate of a smaller identity. Entities whose candidate
    is rejected are retried with a new one.
    """
    kind = col("kind")
    real_identity = col("identity")
    surrogate = col("surrogate")
    assignments = entities.select(
        kind, real_identity, lit(None).cast("string").alias("surrogate")
    )
    for attempt in range(MAX_ATTEMPTS):
        seeded_df = pushdown_barrier(
            assignments.withColumn(
                "seed", derive_seed(key, kind, real_identity, lit(attempt))
            )
        )
        candidate = coalesce(
            surrogate, generate_surrogate(kind, real_identity, col("seed"), attempt)
        )
        priority = when(surrogate.isNull(), 2).otherwise(1)
        claims = array(
            struct(real_identity.alias("claim"), lit(0).alias("standing")),
            struct(candidate.alias("claim"), priority.alias("standing")),
        )
        collision_window = Window.partitionBy("kind", "claim").orderBy(
            "standing", "identity"
        )
        accepted_claim = when(row_number().over(collision_window) == 1, col("claim"))
        resolved_df = seeded_df.select(kind, real_identity, inline(claims)).withColumn(
            "surrogate", accepted_claim
        )
        assignments = materialize(
            resolved_df.filter("standing > 0").select(kind, real_identity, surrogate)
        )
        if assignments.filter(surrogate.isNull()).count() == 0:
            return assignments
    raise RuntimeError(f"some entities found no free surrogate in {MAX_ATTEMPTS} tries")


def _digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256)).alias("digest")


def _extract_distinct_mentions(texts: DataFrame) -> DataFrame:
    """Return each ``mention`` per distinct text, with its index ``place`` and text ``digest``."""
    mentions_df = pushdown_barrier(texts.withColumn("mentions", mentions(col("text"))))
    # Without the barrier, the whole text would be rehashed for each of its mentions.
    hashed_df = pushdown_barrier(
        mentions_df.filter(array_size("mentions") > 0).select(
            _digest("text"), "mentions"
        )
    )
    return hashed_df.select(
        "digest", posexplode("mentions").alias("place", "mention")
    ).distinct()


def _parts(mentions_df: DataFrame) -> DataFrame:
    parts = posexplode(parse_mention(col("mention"))).alias("word", "part")
    flattened_df = mentions_df.select("digest", "place", parts).select(
        "digest", "place", "word", "part.*"
    )
    return flattened_df.withColumn("identity", identity(col("kind"), col("written")))


def _build_replacements(mention_parts: DataFrame, key: str) -> DataFrame:
    """Return newline-delimited ``replacements`` and the ``names`` lookup for each distinct text."""
    kind, original = col("kind"), col("written")
    replacement = (
        when(kind == "title", original)
        .when(kind == "given_name", substitute_given_name(original, key))
        .otherwise(apply_mention_format(kind, col("surrogate"), original))
    )
    separator = when((col("place") > 0) & (col("word") == 0), "\n").otherwise("")
    fragment = struct("place", "word", concat(separator, "lead", "new").alias("text"))
    sorted_fragments = sort_array(collect_list(fragment))
    name_mapping = when(kind.isin("given_name", "surname"), struct("old", "new"))
    return (
        mention_parts.withColumns(
            {"old": concat(original, "tail"), "new": concat(replacement, "tail")}
        )
        .groupBy("digest")
        .agg(
            array_join(sorted_fragments["text"], "").alias("replacements"),
            sort_array(collect_set(name_mapping)).alias("names"),
        )
    )


def _replace_standalone_names(segment: Column, names: Column) -> Column:
    """Replace ``names`` in a segment between mentions; return its ``text`` and ``n_names``."""

    def rewrite_segment(words: Column) -> Column:
        replacements = transform(words, lambda word: coalesce(word.new, word.old))
        text = _interleave_segments(
            split(segment, STANDALONE_NAME_PATTERN), replacements
        )
        return _build_segment(text, array_size(array_compact(words.new)))

    words = transform(
        regexp_extract_all(segment, lit(STANDALONE_NAME_PATTERN), 0),
        lambda word: struct(
            word.alias("old"), _lookup_surrogate_name(word, names).alias("new")
        ),
    )
    # Bind the words to a lambda argument so the lookups run once, not once per reference.
    rewritten_segment = transform(array(words), rewrite_segment)[0]
    return when(array_size(names) > 0, rewritten_segment).otherwise(
        _build_segment(segment, lit(0))
    )


def _build_segment(text: Column, n_names: Column) -> Column:
    return struct(text.alias("text"), n_names.alias("n_names"))


def _lookup_surrogate_name(word: Column, names: Column) -> Column:
    """Look up a word's surrogate by binary search.

    Spark map lookups are linear scans, and a text such as a directory contains very many names.
    """

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(names, next_index).old <= word, next_index).otherwise(index)

    def get_match(index: Column) -> Column:
        return when(get(names, index).old == word, get(names, index).new)

    exponents = sequence(ceil(log2(array_size(names))).cast("int"), lit(0))
    return aggregate(exponents, lit(0), advance, get_match)


def _interleave_segments(segments: Column, replacements: Column) -> Column:
    """Concatenate ``segments``, inserting one of ``replacements`` between each adjacent pair."""
    return array_join(
        zip_with(
            segments, replacements, lambda left, right: concat_ws("", left, right)
        ),
        "",
    )
