"""Rule-based quality filtering using text statistics and the n-gram log-likelihood ratio of trusted text to the corpus.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), normalised by text length and compared with a threshold. Everything runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.llm.corpus import select_texts
from propstar.llm.expressions import WHITE_SPACE, let, split_words
from propstar.operators.columns import with_pushdown_barrier

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Store log ratios as fixed-point integers (thousandths) so that sums don't depend on summation order.
_LOG_RATIO_SCALE = 1_000

_SYMBOL = "[#*$%&|<>]"
_WORD_OR_PUNCTUATION = r"[^\s\p{Punct}]+|\p{Punct}+"


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 15,
    smoothing: float = 10.0,
) -> list[int]:
    """Return ln(relative frequency in ``trusted`` / in ``docs``) per unigram and bigram hash bucket, in thousandths.

    Neither input is sampled, and each task shuffles at most one row per bucket. ``smoothing`` is added to a bucket's
    trusted count and to its expected count based on the corpus, so low-count buckets stay near 0. With no trusted
    text, all log ratios are 0.
    """
    combined = (
        select_texts(docs)
        .withColumn("trusted", F.lit(0))
        .union(select_texts(trusted).withColumn("trusted", F.lit(1)))
    )
    tokenized = with_pushdown_barrier(
        combined.select("trusted", _tokenize(F.col("text")).alias("tokens")), "tokens"
    )
    bucket_ids = F.array(*_ngram_buckets(F.col("tokens"), F.col("pos"), n_buckets))
    ngrams = tokenized.select("*", F.posexplode("tokens")).select(
        "trusted", F.explode(bucket_ids).alias("bucket")
    )
    counts = ngrams.groupBy("bucket").agg(
        F.sum("trusted").alias("target"), F.sum(1 - F.col("trusted")).alias("raw")
    )

    # The unpartitioned window holds only one row per bucket.
    expected = F.expr(
        "raw * coalesce(try_divide(sum(target) OVER (), sum(raw) OVER ()), 0)"
    )
    log_ratio = F.round(
        _LOG_RATIO_SCALE * F.log((F.col("target") + smoothing) / (expected + smoothing))
    ).cast("int")
    log_ratio_by_bucket = dict(counts.select("bucket", log_ratio).collect())
    return [log_ratio_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def apply_rules(
    docs: DataFrame, log_ratios: Sequence[int], threshold: float = -0.25
) -> DataFrame:
    """Return each row's text statistics, mean n-gram ``log_ratio`` and ``kept`` flag, without a shuffle.

    - ``n_words`` and ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them.
    - ``n_symbols``: the number of ``# * $ % & | < >`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a word trigram that occurs more than once.
    - ``base_failed``: the text has fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` are repeated.

    A text is kept if it passes the base rules and its log ratio is at least ``threshold``. An empty text has a log
    ratio of 0 and fails. Duplicate rows are preserved. Null text is treated as empty, and long texts are not truncated.
    Rows with a null id are dropped, other columns are ignored, and empty input yields no rows.
    """
    text = F.col("text")
    metrics = select_texts(docs).select(
        "doc_id",
        _compute_text_counts(text).alias("counts"),
        _mean_log_ratio(text, log_ratios).alias("log_ratio"),
    )
    n_words = F.col("counts.n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    passes_rules = ~base_failed & (F.col("log_ratio") >= threshold)
    return with_pushdown_barrier(metrics, "counts", "log_ratio").select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "log_ratio",
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_OR_PUNCTUATION), 0)


def _ngram_buckets(tokens: Column, pos: Column, n_buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram ending at ``pos``. The first bigram is left-padded."""
    token = F.get(tokens, pos)
    previous = F.coalesce(F.get(tokens, pos - 1), F.lit(""))
    return [
        F.pmod(ngram_hash, F.lit(n_buckets))
        for ngram_hash in (F.hash(token), F.hash(previous, token))
    ]


def _mean_log_ratio(text: Column, log_ratios: Sequence[int]) -> Column:
    # Spark constant-folds this into a single array. Building one literal per bucket would take seconds.
    lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast("array<bigint>")

    def compute_mean(tokens: Column) -> Column:
        def add_log_ratios(acc: Column, pos: Column) -> Column:
            return sum(
                (
                    F.get(lookup, bucket)
                    for bucket in _ngram_buckets(tokens, pos, len(log_ratios))
                ),
                acc,
            )

        total = F.aggregate(
            F.sequence(F.lit(0), F.size(tokens) - 1),
            F.lit(0).cast("bigint"),
            add_log_ratios,
        )
        return F.when(
            F.size(tokens) > 0, total / F.size(tokens) / (2 * _LOG_RATIO_SCALE)
        ).otherwise(0.0)

    return let(_tokenize(text), compute_mean)


def _compute_text_counts(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )

    def build_counts(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(split_words(text), build_counts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once. Expects at least four words.

    Sorting makes equal trigrams adjacent. Integers sort much faster than strings, so trigrams are first sorted by a key
    with a hash in the high 32 bits and the position in the low 32. Only those that share a hash are compared exactly.
    """

    def pack_key(last_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(F.get(tokens, pos), F.get(tokens, pos + 1), last_word), 32
        ).bitwiseOR(pos)

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, pos + 1, 3)).alias("run"),
            pos.alias("place"),
        )

    keys = F.transform(F.slice(tokens, 3, F.size(tokens)), pack_key)
    candidates = _find_duplicates_by_key(keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, get_trigram), lambda trigram: trigram["run"]
    )
    covered_positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
