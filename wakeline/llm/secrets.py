"""Detect credentials, using distinct owner counts to separate widely copied examples from live secrets.

Regex rules extract candidates, then distinct repositories and owners are counted per value hash over the whole
corpus. A value shared by many owners usually comes from documentation, while a random-looking one unique to its owner
is likely to be real. Only built-in Spark functions are used, and candidate values are hashed before any shuffle.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    expr,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wakeline.llm.frames import join_as_struct, doc_id, let, row_key
from wakeline.runtime import checkpoint, lookup_table


@dataclass(frozen=True)
class Rule:
    """A detection rule. The value is capture ``group`` of the pattern and needs at least ``least_length`` characters.

    Matches of a high-confidence (``certain``) rule are always reported; others only if they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0
    certain: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_OPAQUE_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]++={0,2}"

RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, least_length=6, certain=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Rule("hex", r"[0-9a-f]{24,}", certain=True),
    # Documented token prefixes of selected vendors.
    Rule(
        "vendor", r"(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}"
    ),
    Rule("login", r"://[^\s:/@]{1,64}:([^\s/@]{6,256})@", group=1),
    Rule("opaque", _OPAQUE_TOKEN_PATTERN),
)

# A live value has at least this many distinct characters and does not match the placeholder pattern.
_MIN_DISTINCT_CHARS = 6
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your|xxxx|123456|abcdef"
)


def _is_likely_secret(value: Column) -> Column:
    unused_chars = call_function("translate", lit(string.printable), value, lit(""))
    has_enough_distinct_chars = (
        len(string.printable) - length(unused_chars) >= _MIN_DISTINCT_CHARS
    )
    return (
        has_enough_distinct_chars
        & value.rlike(r"\d|[a-z][A-Z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _find_candidates(
    docs: DataFrame, owner: Column | str, repository: Column | str
) -> DataFrame:
    """Return one row per match, with the gap and match lengths whose running sum gives its offset in code points."""
    text = col("text")
    rule_structs = [
        struct(
            lit(rule_index).alias("rule"),
            *[lit(value).alias(name) for name, value in vars(rule).items()],
            regexp_extract_all(text, lit(rule.pattern), 0).alias("matches"),
        )
        for rule_index, rule in enumerate(RULES)
    ]
    ownership_columns = [
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
    ]
    keyed_docs = docs.select(row_key("text").alias("key"), *ownership_columns, text)
    matches = keyed_docs.select("*", inline(array(*rule_structs))).filter(
        "size(matches) > 0"
    )
    segments = arrays_zip("matches", split(text, col("pattern")).alias("gaps"))
    matches = matches.select("*", posexplode(segments).alias("number", "piece")).filter(
        "piece.matches IS NOT NULL"
    )

    value = expr("regexp_extract(piece.matches, pattern, `group`)")
    return matches.select(
        *["key", "owner", "repository", "rule", "kind", "certain", "number"],
        length("piece.gaps").alias("gap"),
        length("piece.matches").alias("length"),
        (length(value) >= col("least_length")).alias("long_enough"),
        unhex(sha2(value, 256)).alias("value_hash"),
        _is_likely_secret(value).alias("looks_live"),
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, aggregating in three stages to avoid skew on common values."""
    per_owner = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    return per_owner.groupBy("value_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


@dataclass(frozen=True)
class OwnershipConfig:
    """A document's owner and repository columns, and the minimum counts for classifying a value as an example."""

    owner: Column | str = "source"
    repository: Column | str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _compute_findings(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return ``key`` and sorted ``findings`` for each distinct row with at least one finding."""
    candidates = checkpoint(
        _find_candidates(docs, ownership.owner, ownership.repository)
    )
    end = F.sum(expr("gap + length")).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    spans = (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumn("end", end)
        .filter("long_enough")
    )

    is_example = col("n_owners") >= ownership.example_owners
    is_example &= col("n_repositories") >= ownership.example_repositories
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = spans.join(
        lookup_table(_count_owners_and_repositories(candidates)), "value_hash"
    ).withColumn("verdict", verdict)
    details = [
        "rule",
        "end",
        "kind",
        "certain",
        "verdict",
        "n_owners",
        "n_repositories",
    ]
    finding = struct(
        expr("end - length AS start"),
        *details,
        lower(F.hex("value_hash")).alias("value_sha256"),
    )
    grouped = classified.filter("certain OR verdict = 'live'").groupBy("key")
    return grouped.agg(sort_array(collect_list(finding)).alias("findings"))


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per row, including null ids. The array is empty if nothing is found.

    A finding has the ``start`` and ``end`` of the full match (zero-based code points, end exclusive), its ``kind``,
    the hash of its value, that value's ``n_owners`` and ``n_repositories``, and a ``verdict``: example, live or
    placeholder. Matches of the same kind never overlap. Findings are sorted by start, then in ``RULES`` order.

    Null counts as one distinct owner or repository. Duplicate rows do not inflate the counts.
    """
    joined, struct_column = join_as_struct(
        docs, row_key("text"), lookup_table(_compute_findings(docs, ownership)), "left"
    )
    return joined.select(
        doc_id(), coalesce(col(struct_column)["findings"], array()).alias("findings")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans with ``mask``, merging overlaps. A span's ``reach`` is the maximum end of earlier spans."""

    def apply_masks(code_points: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                substring(code_points, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        leading_spans = F.filter(spans, lambda span: span["start"] >= span["reach"])
        gaps = transform(
            leading_spans, lambda span: slice_text(span["reach"], span["start"])
        )
        return array_join(
            array_append(gaps, slice_text(array_max(spans["end"]), length(text))), mask
        )

    # UTF-32 is fixed-width, so each slice is located in constant time rather than by scanning from the start.
    return let(encode(text, "UTF-32"), apply_masks)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
    length_column: str = "n_chars",
) -> DataFrame:
    """Return all rows with every finding replaced by ``mask``, except for widely copied examples.

    Overlapping findings share one mask, and ``length_column``, if present, is updated to the new character count.
    Other rows, including those with null text, are unchanged.
    """
    spans = (
        _compute_findings(docs, ownership)
        .select("key", inline("findings"))
        .filter("verdict != 'example'")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "reach", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    spans = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "reach", "end"))).alias("spans")
    )

    joined, struct_column = join_as_struct(
        docs, row_key("text"), lookup_table(spans), "left"
    )
    masked_text = _mask_spans(col("text"), col(struct_column)["spans"], mask)
    has_secrets = col(struct_column).isNotNull()
    redacted = joined.withColumn(
        "text", when(has_secrets, masked_text).otherwise(col("text"))
    )
    if length_column in docs.columns:
        redacted = redacted.withColumn(
            length_column,
            when(has_secrets, length("text")).otherwise(col(length_column)),
        )
    return redacted.drop(struct_column)
