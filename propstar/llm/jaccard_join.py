"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Documents with identical shingle sets are deduplicated to one representative. Sets that share too few shingles with
   the rest of the corpus cannot match anything and are pruned. This removes most of a corpus.
2. The remaining sets are partitioned into bounded-size groups of similar sets, each stored with the union of its tokens.
3. The matrix records which groups contain which tokens, and which set sizes they can match. A group is pruned if it
   contains none of a query's rarest tokens, or has them only in sets of incompatible size. Otherwise the overlap with
   its token union is an upper bound, and only groups whose bound meets the threshold are verified.

A large cluster of near duplicates spans many groups, which are all candidates for each other. The first pass therefore
compares groups with only one anchor group per token: the one with the smallest set, which is the easiest to match. The
second pass rebuilds the non-isolated groups by the connected components found so far, and compares all candidate pairs
except those within a component. No edge that could merge two components is missed, and no cluster is expanded into all
of its pairs.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.llm.corpus import (
    hash_threshold,
    drop_null_ids,
    join_sparse,
    select_texts,
    temp_column_name,
)
from propstar.llm.expressions import let
from propstar.llm.tasks import (
    SLICE_BYTES,
    to_record_batch,
    split_batches_by_size,
    map_batches,
    chunk_by_weight,
)
from propstar.llm.text_arrays import RaggedArray, shingle_sets
from propstar.llm.token_groups import (
    MAX_MEMBERS,
    Group,
    Member,
    form_groups,
    links_between,
    prefix_index_entries,
)
from propstar.operators.components import connected_components
from propstar.operators.joins import skew_safe_join
from propstar.operators.ordering import cluster_by_range
from propstar.runtime import checkpoint, materialize

# Approximate maximum number of tokens a task buffers before forming groups.
_TOKENS_PER_BATCH = 1 << 21

_INT64_LIST = pa.list_(pa.int64())
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})
_PAIR_SCHEMA = _EDGE_SCHEMA.append(pa.field("similarity", pa.float64()))
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
    }
)
_TOKEN_SET_SCHEMA = pa.schema({"doc_id": pa.int64(), "tokens": _INT64_LIST})
_CELLS_TYPE = pa.struct(
    {"token": _INT64_LIST, "smallest": _INT64_LIST, "reach": _INT64_LIST}
)
_GROUP_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "component": pa.int64(),
        "doc_ids": _INT64_LIST,
        "probes": _CELLS_TYPE,
        "indexed": _CELLS_TYPE,
        "links": pa.list_(pa.struct(_EDGE_SCHEMA)),
        "content": pa.binary(),
    }
)


def cluster_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's set consists of its distinct shingles of ``width`` words, with ASCII letters lowercased. A shorter
    document forms a single shingle. Shingles are identified by 64-bit hashes. Two documents match if their Jaccard
    similarity is at least ``percent`` percent. A document without words matches nothing. Rows with the same id are
    treated as one document and produce one row; if their texts differ, the one with the largest ``xxhash64`` is used.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    profiles, sets = _prepare_join_inputs(docs, percent, width)
    components = _find_connected_components(sets, percent)
    clusters = skew_safe_join(
        profiles, components.toDF("representative", "component"), ["representative"]
    )
    component_id = F.coalesce("component", "representative").alias("component_id")
    return clusters.select("doc_id", F.col("size").alias("n_shingles"), component_id)


def find_similar_pairs(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Return the pairs behind ``cluster_near_duplicates``: ``doc_id``, the larger ``other_id``, and ``similarity``.

    Documents with identical sets are represented by their minimum id, which is paired with each of the others at
    similarity 1. Every match between distinct sets produces a row, so a large cluster can produce very many rows.
    """

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_group, candidate_group in _deserialize_group_pairs(batches):
            links = links_between(query_group, candidate_group, percent)
            is_symmetric_duplicate = (links.left > links.right) & (
                query_group.doc_ids[0] == candidate_group.doc_ids[0]
            )
            yield pa.record_batch(
                [column[~is_symmetric_duplicate] for column in links],
                schema=_PAIR_SCHEMA,
            )

    profiles, sets = _prepare_join_inputs(docs, percent, width)
    groups = _groups(sets.withColumn("component", F.col("doc_id")), percent)
    group_pairs = _join_group_contents(
        groups, _find_candidate_group_pairs(groups)
    ).union(groups.select("content", "content"))
    links = map_batches(group_pairs, compare_groups, _PAIR_SCHEMA).withColumns(
        {
            "doc_id": F.least("doc_id", "other_id"),
            "other_id": F.greatest("doc_id", "other_id"),
        }
    )
    return links.union(
        profiles.filter("doc_id != representative").select(
            "representative", "doc_id", F.lit(1.0)
        )
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, deduplicating rows that share that id."""
    docs = drop_null_ids(docs)
    keep_col = temp_column_name()
    row_col = temp_column_name()
    clusters = cluster_near_duplicates(docs, percent, width).join(
        docs.groupBy("doc_id").count(), "doc_id"
    )
    keep_flags = clusters.filter("doc_id != component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id"
    )
    flagged_docs = join_sparse(
        docs, materialize(keep_flags.toDF("doc_id", keep_col), "copies"), "doc_id"
    )

    duplicates_by_id = (
        flagged_docs.filter(F.col(keep_col)).drop(keep_col).groupBy("doc_id")
    )
    deduplicated = duplicates_by_id.agg(
        F.max_by(F.struct("*"), F.xxhash64(F.coalesce("text", F.lit("")))).alias(
            row_col
        )
    )
    return (
        flagged_docs.filter(F.isnull(keep_col))
        .drop(keep_col)
        .union(deduplicated.select(f"{row_col}.*"))
    )


def _prepare_join_inputs(
    docs: DataFrame, percent: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the profiles of all documents and the ranked token sets of the match candidates."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}.")
    docs = select_texts(docs).withColumn("version", F.xxhash64("text"))
    profiles = materialize(_build_profiles(docs, width), "profiles")
    candidates = materialize(
        _find_candidates(docs, profiles, percent, width), "suspects"
    )
    return profiles, materialize(
        _build_ranked_sets(docs, candidates, percent, width), "sets"
    )


def _build_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return each id's count of ``rows``, text ``version``, set ``size``, and the minimum and count of ids with that set."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], width)
            digests = [hashlib.sha256(tokens).digest()[:16] for tokens in sets]
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], list(map(len, sets)), digests],
                schema=_PROFILE_SCHEMA,
            )

    by_id = map_batches(docs, profile_batches, _PROFILE_SCHEMA).groupBy("doc_id")
    deduplicated = by_id.agg(
        F.max(F.struct("version", "size", "digest")).alias("set"),
        F.count("*").alias("rows"),
    )
    sets = materialize(deduplicated.select("doc_id", "rows", "set.*"), "digests")
    by_digest = sets.filter("size > 0").groupBy("digest")
    representatives = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    representative_id = F.coalesce("first", "doc_id").alias("representative")
    return skew_safe_join(sets, representatives, ["digest"]).select(
        "doc_id", "version", "size", "rows", representative_id, "copies"
    )


def _build_token_sets(docs: DataFrame, width: int, fraction: float = 1.0) -> DataFrame:
    """Return ``doc_id`` and its ``tokens``, filtered to the lowest ``fraction`` of the hash range."""
    max_hash = hash_threshold(fraction)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sets = [
                tokens[tokens <= max_hash]
                for tokens in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                [batch["doc_id"], RaggedArray.of(sets).as_lists()],
                schema=_TOKEN_SET_SCHEMA,
            )

    return map_batches(
        docs.select("doc_id", "text"), shingle_batches, _TOKEN_SET_SCHEMA
    )


def _find_candidates(
    docs: DataFrame, profiles: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return representatives that may match, pruning those with too many tokens exclusive to them and their duplicates.

    Pruning doesn't need to look up every token: 1.5 times the required number of exclusive tokens is enough for most
    documents. Only one hash range is therefore counted, the same for all documents. Any document that this can't rule
    out remains a candidate and is compared in full.
    """
    tokens = _build_token_sets(
        docs, width, min(1.5 * (101 - percent) / 100, 1.0)
    ).select("doc_id", F.explode("tokens"))
    token_counts = tokens.groupBy("col").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    exclusive_counts = token_counts.groupBy("doc_id", "copies").agg(
        F.count("*").alias("private")
    )
    representatives = profiles.filter("doc_id = representative AND size > 0").join(
        exclusive_counts, ["doc_id", "copies"], "left"
    )
    is_candidate = F.expr(
        f"rows > 1 OR 100 * (size - coalesce(private, 0)) >= {percent} * size"
    )
    return representatives.filter(is_candidate).select(
        "doc_id", F.col("version").alias("chosen")
    )


def _build_ranked_sets(
    docs: DataFrame, candidates: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return ``doc_id``, ``size``, shared ``tokens`` by ascending frequency, and a blocking ``key`` for similar sets.

    The key is the smallest token whose frequency is near the set's median. This skips both document-specific edits,
    which are rarer, and boilerplate, which is more common.
    """
    candidate_docs = (
        join_sparse(docs, candidates, "doc_id", "inner")
        .filter("version = chosen")
        .dropDuplicates(["doc_id"])
    )
    sets = materialize(_build_token_sets(candidate_docs, width), "shingles")
    postings = sets.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("size"),
        F.explode("tokens").alias("token"),
    )
    shared_postings = skew_safe_join(
        postings,
        postings.groupBy("token").count().filter("count > 1"),
        ["token"],
        "inner",
    )
    ranked = shared_postings.groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("all")
    )

    near_median_entries = let(
        F.expr("all[size(all) DIV 2].count"),
        lambda median: F.filter(
            "all", lambda entry: entry["count"].between(median / 2, median * 2)
        ),
    )
    return ranked.filter(
        F.size("all").cast("bigint") * 100 >= percent * F.col("size")
    ).select(
        "doc_id",
        "size",
        F.col("all.token").alias("tokens"),
        F.array_min(near_median_entries["token"]).alias("key"),
    )


def _find_connected_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node`` and ``component`` for each set that is connected to a smaller id."""
    groups = _groups(sets.withColumn("component", F.col("doc_id")), percent)
    anchors = (
        _build_token_matrix(groups, "indexed")
        .groupBy("token")
        .agg(F.min(F.struct("smallest", "group")).alias("anchor"))
    )
    anchor_matches = skew_safe_join(
        _build_token_matrix(groups, "probes"), anchors, ["token"], "inner"
    ).filter("group != anchor.group")
    by_pair = anchor_matches.groupBy("group", F.col("anchor.group").alias("other"))
    anchor_pairs = materialize(
        by_pair.agg(F.expr("bool_or(reach >= anchor.smallest) AS is_likely")), "anchors"
    )
    initial_components = connected_components(
        _links(groups, anchor_pairs.filter("is_likely"), percent)
    )

    unresolved_groups = skew_safe_join(
        groups,
        anchor_pairs.selectExpr("explode(array(group, other)) AS group").distinct(),
        ["group"],
        "inner",
    )
    assignments = unresolved_groups.select(F.explode("doc_ids").alias("node")).join(
        initial_components, "node", "left"
    )
    assignments = materialize(
        assignments.select("node", F.coalesce("component", "node")).toDF(
            "doc_id", "component"
        ),
        "known",
    )
    groups = _groups(join_sparse(sets, assignments, "doc_id", "inner"), percent)
    return connected_components(
        initial_components.union(
            _links(groups, _find_candidate_group_pairs(groups), percent)
        )
    )


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Sort the sets by key and component and split them into groups. A hot key is spread over as many tasks as needed.

    A group's ``component`` is set only if all its members share it, and ``links`` holds the edges between members. For
    two matching sets, the prefix filter ensures the larger's ``probes`` share a token with the smaller's ``indexed``.
    """

    def iter_keyed_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Member]]:
        for batch in batches:
            keys, *member_fields = (
                batch[name].to_pylist()
                for name in ("key", "doc_id", "size", "component")
            )
            tokens = RaggedArray(
                batch["tokens"].values.to_numpy(), batch["tokens"].offsets.to_numpy()
            ).rows()
            yield from zip(keys, map(Member, *member_fields, tokens))

    def iter_group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, keyed_members in groupby(iter_keyed_members(batches), itemgetter(0)):
            for chunk in chunk_by_weight(
                map(itemgetter(1), keyed_members), get_member_weight, _TOKENS_PER_BATCH
            ):
                yield from (
                    build_group_row(members, group)
                    for members, group in form_groups(chunk)
                )

    def get_member_weight(member: Member) -> int:
        return max(len(member.tokens), _TOKENS_PER_BATCH // MAX_MEMBERS)

    def build_group_row(members: list[Member], group: Group) -> tuple:
        component = (
            members[0].component
            if members[0].component == members[-1].component
            else None
        )
        probes = prefix_index_entries(
            members, [member.prefix(percent, 100) for member in members], percent
        )
        indexed = prefix_index_entries(
            members,
            [member.prefix(2 * percent, 100 + percent) for member in members],
            percent,
        )
        links = links_between(group, group, percent).spanning()
        return (
            members[0].doc_id,
            component,
            group.doc_ids,
            probes,
            indexed,
            links,
            group.to_bytes(),
        )

    def build_group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(chunk, _GROUP_SCHEMA)
            for chunk in chunk_by_weight(
                iter_group_rows(batches), lambda row: len(row[-1]), SLICE_BYTES
            )
        )

    return checkpoint(
        map_batches(
            cluster_by_range(sets, ["key", "component", "doc_id"]),
            build_group_batches,
            _GROUP_SCHEMA,
        )
    )


def _build_token_matrix(groups: DataFrame, cells: str) -> DataFrame:
    """Return rows of ``token``, ``smallest``, ``reach``, ``group`` and ``side``. Groups in one component share a side."""
    side = F.struct(
        "component", F.when(F.isnull("component"), F.col("group")).alias("mixed")
    )
    cell_arrays = groups.select(f"{cells}.*", "group", side.alias("side"))
    return cell_arrays.select(
        F.inline(F.arrays_zip(*_CELLS_TYPE.names)), "group", "side"
    )


def _find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Pair each ``group`` with every size-compatible ``other`` on a different ``side`` that indexes one of its probes.

    Sides are joined before their groups, so pairs within a side, or with a size-incompatible side, are never generated.
    """
    size_filter = "reach >= other_smallest AND other_reach >= smallest"
    indexed = _build_token_matrix(groups, "indexed").toDF(
        "token", "other_smallest", "other_reach", "other", "other_side"
    )
    size_bounds = F.min("other_smallest").alias("other_smallest"), F.max(
        "other_reach"
    ).alias("other_reach")
    side_pairs = skew_safe_join(
        _build_token_matrix(groups, "probes"),
        indexed.groupBy("token", "other_side").agg(*size_bounds),
        ["token"],
        "inner",
    )
    side_pairs = side_pairs.filter(f"side != other_side AND {size_filter}").drop(
        "other_smallest", "other_reach"
    )
    return skew_safe_join(side_pairs, indexed, ["token", "other_side"], "inner").filter(
        size_filter
    )


def _join_group_contents(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return both groups' serialized contents for each distinct unordered (``group``, ``other``) pair in ``pairs``."""
    distinct_pairs = pairs.selectExpr(
        "least(group, other) AS one", "greatest(group, other) AS two"
    ).distinct()
    contents = groups.select("group", "content")
    with_queries = skew_safe_join(
        distinct_pairs, contents.toDF("one", "queries"), ["one"], "inner"
    )
    return skew_safe_join(
        with_queries, contents.toDF("two", "opened"), ["two"], "inner"
    ).select("queries", "opened")


def _deserialize_group_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Group, Group]]:
    for batch in batches:
        for query_content, candidate_content in zip(*batch.columns):
            yield Group.from_bytes(query_content.as_py()), Group.from_bytes(
                candidate_content.as_py()
            )


def _links(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Return spanning edges for the matches within each group and between each ``group`` and ``other`` in ``pairs``."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for pair in _deserialize_group_pairs([batch])
                for link in links_between(*pair, percent).spanning()
            ]
            yield to_record_batch(links, _EDGE_SCHEMA)

    cross_group_links = map_batches(
        _join_group_contents(groups, pairs), compare_groups, _EDGE_SCHEMA
    )
    return materialize(
        groups.select(F.inline("links")).union(cross_group_links), "links"
    )
