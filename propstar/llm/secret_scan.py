"""Secret detection and redaction with regular expressions, prefiltered by a trigram inverted index.

Each rule's pattern is compiled to a Boolean trigram query. The queries are evaluated on the index's postings, and each
pattern runs only on its candidate documents. A rule with no required trigrams runs on every document. Everything runs
in the JVM, and only the texts of candidates are shuffled.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.llm.corpus import (
    drop_null_ids,
    join_sparse,
    text_or_empty,
    select_texts,
    temp_column_name,
)
from propstar.llm.expressions import bit_mask, let, prefix_scan
from propstar.llm.trigram_query import MATCH_ALL, Query, trigram_query
from propstar.runtime import materialize


class Rule(NamedTuple):
    """A secret detection rule.

    ``pattern`` is a Java regex that must not match the empty string. A match is reported only if capture group
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus published key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule(
        "url_login",
        r"(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis)://[^\s:/@]+:[^\s/@]+@",
    ),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
)

MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a byte-trigram inverted index of the lower-cased texts, with ``trigram``, ``block`` and ``members``.

    ``members`` is a bitmap in which bit i represents document ``64 * block + i``. The index can be stored for later
    scans and appended to. If it is not materialised, Spark computes only the postings that a scan needs.
    """
    lowercased = select_texts(docs).select(
        "doc_id", F.lower("text").cast("binary").alias("bytes")
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    ).alias("place")
    trigram = F.substring("bytes", F.col("place"), F.lit(3)).alias("trigram")
    postings = lowercased.select("*", positions).groupBy(
        trigram, F.shiftright("doc_id", 6).alias("block")
    )
    return postings.agg(F.bit_or(bit_mask(F.col("doc_id"))).alias("members"))


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return the ``doc_id`` of each document that matches any query, with the matching query ids in ``admitted_by``."""
    trigrams = sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
    col_names = {trigram: f"has_{i}" for i, trigram in enumerate(trigrams)}
    postings = index.filter(
        F.col("trigram").isin([trigram.encode() for trigram in trigrams])
    )
    blocks = postings.groupBy("block").agg(
        *(
            F.bit_or(
                F.when(
                    F.col("trigram") == trigram.encode(), F.col("members")
                ).otherwise(0)
            ).alias(name)
            for trigram, name in col_names.items()
        )
    )

    def evaluate_query(query: Query) -> Column:
        clause_bitmaps = (
            reduce(Column.bitwiseAND, (F.col(col_names[t]) for t in sorted(clause)))
            for clause in query
        )
        return reduce(Column.bitwiseOR, clause_bitmaps)

    bitmaps = F.map_from_arrays(
        F.lit(list(queries)), F.array(*map(evaluate_query, queries.values()))
    )
    exploded = blocks.select("block", bitmaps.alias("answers")).select(
        "*", F.expr("explode(sequence(0, 63)) AS bit")
    )
    matched_query_ids = F.map_keys(
        F.map_filter("answers", lambda _, bitmap: F.getbit(bitmap, F.col("bit")) == 1)
    )
    candidates = exploded.select(
        F.expr("64 * block + bit AS doc_id"), matched_query_ids.alias("admitted_by")
    )
    return candidates.filter(F.size("admitted_by") > 0)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with ``start``, ``rule`` index, ``end`` and ``kind``.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short. Spans cover the full
    match and use zero-based, end-exclusive code point offsets. They are sorted by start, then by rule. Duplicate rows
    are preserved. ``index`` is a stored result of ``build_trigram_index`` and must cover the documents.

    Null or empty text has no spans, and long texts are not truncated. Rows with a null id are dropped, other columns
    are ignored, and empty input yields no rows.
    """
    return _with_spans(select_texts(docs), "spans", rules, index).drop("text")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds with ``mask``, merging overlapping spans.

    If there is an ``n_chars`` column, it is recomputed for redacted rows. Other rows are unchanged, including nulls.
    """
    spans_col = temp_column_name()
    has_spans = F.size(spans_col) > 0
    redacted = _with_spans(drop_null_ids(docs), spans_col, rules, None).withColumn(
        "text",
        F.when(
            has_spans, _mask_spans(text_or_empty(), F.col(spans_col), mask)
        ).otherwise(F.col("text").cast("string")),
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", F.when(has_spans, F.length("text")).otherwise(F.col("n_chars"))
        )
    return redacted.drop(spans_col)


def _with_spans(
    docs: DataFrame, col_name: str, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    queries = {i: query for i, query in queries.items() if query != MATCH_ALL}
    if queries:
        candidates = find_candidates(
            build_trigram_index(docs) if index is None else index, queries
        )
        docs = join_sparse(
            docs,
            materialize(candidates, "candidates").toDF("doc_id", col_name),
            "doc_id",
        )

    rule_spans = []
    empty_spans = F.array().cast(_SPANS_TYPE)
    for i, rule in enumerate(rules):
        is_candidate = (
            F.coalesce(F.array_contains(col_name, i), F.lit(False))
            if i in queries
            else F.lit(True)
        )
        has_match = is_candidate & text_or_empty().rlike(rule.pattern)
        rule_spans.append(
            F.when(has_match, _find_rule_spans(text_or_empty(), rule, i)).otherwise(
                empty_spans
            )
        )
    return docs.withColumn(col_name, F.sort_array(F.concat(empty_spans, *rule_spans)))


def _find_rule_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's spans. Spark omits match offsets, so they come from a cumulative sum of match and gap lengths."""
    full_matches, groups = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )

    def to_span(match: Column) -> Column:
        return F.struct(
            match["end"] - F.length(match["whole"]),
            F.lit(rule_index),
            match["end"],
            F.lit(rule.kind),
        )

    def build_spans(match_texts: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(match_texts))
        ends = prefix_scan(
            F.zip_with(
                gaps, match_texts, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        matches = F.arrays_zip(match_texts, groups, ends).cast(
            "array<struct<whole: string, group: string, end: int>>"
        )
        return F.transform(
            F.filter(
                matches, lambda match: F.length(match["group"]) >= rule.min_length
            ),
            to_span,
        )

    return let(full_matches, build_spans).cast(_SPANS_TYPE)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``. Slices a code point array because ``substring`` would rescan the text per span."""

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def mask_span(span: Column, i: Column) -> Column:
            gap_start, gap_end = max_ends[i], span["start"]
            return F.when(
                gap_start <= gap_end,
                F.concat(slice_text(gap_start, gap_end), F.lit(mask)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, mask_span),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    running_max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    return let(
        F.split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: apply_masks(chars, max_ends)
        ),
    )
