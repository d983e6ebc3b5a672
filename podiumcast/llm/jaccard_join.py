"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Two documents are linked if their similarity meets the threshold.

1. Deduplicate documents with identical shingle sets.
2. Apply a prefix filter: take enough of each set's rarest shingles that linked sets must share some of them.
   Dropping tokens that appear in only one prefix eliminates most documents.
3. Partition the remaining documents into size-bounded groups of similar documents.
4. Build the token-group matrix, which records the prefix tokens in each group's union. Summing its rows
   over a query's tokens gives an upper bound on the query's overlap with the members of each group.
5. Shuffle each query only to its candidate groups. Check the bound again on the group's full union,
   and compare the query with every member only if it passes.

Document pairs are never materialized as rows: a group emits one spanning edge and one count per document.

Counting links in a near-duplicate cluster that spans many groups requires sending each query to all of them.
If only components are needed, each query probes one group first, and then only the groups that could still
merge its component with another. The cost of such a cluster is then linear in its size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.components import connected_components
from podiumcast.llm.corpus import (
    select_document_texts,
    flag_shared_keys,
    map_in_fixed_batches,
    filter_shared_keys,
)
from podiumcast.llm.shingle_sets import (
    ShingleSetGroup,
    SimilarityConfig,
    find_local_components,
)
from podiumcast.llm.words import iter_blocks
from podiumcast.operators.joins import size_aware_join, salted_join
from podiumcast.scratch import materialize

# Target weight, in shingles, of a group or a batch of queries. Adding a fixed overhead per document
# bounds both a task's token count and the size of its document-by-document matrix.
GROUP_WEIGHT = 1 << 20
_DOCUMENT_WEIGHT = 512
_FREQUENCY_SKETCH_SIZE = 1 << 22
_BATCH_BYTES = 1 << 24
# Extend each prefix by one token per this many shingles. Each extra token raises the required prefix
# overlap by one, which filters out most documents that only share a quotation.
_SHINGLES_PER_SPARE_TOKEN = 32

# Runs :func:`_compare_block` on the given comparison blocks and returns the materialized results.
CompareFn = Callable[[DataFrame], DataFrame]


def _iter_shingle_set_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, list]]:
    for batch in iter_blocks(batches, size=_BATCH_BYTES):
        sets = [
            tokens
            for block in iter_blocks([batch])
            for tokens in similarity.shingle_sets(block["text"])
        ]
        yield batch["doc_id"].to_numpy(), sets


def _group_identical_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, the minimum id with the same set (``set_id``) and the number of ``copies``."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_set_batches(batches, similarity):
            # Empty sets must not match each other, so each gets a unique digest.
            contents = (
                tokens.tobytes() or b"empty %d" % doc_id
                for doc_id, tokens in zip(doc_ids, sets)
            )
            digests = list(map(xxhash.xxh3_128_digest, contents))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": list(map(len, sets)),
                    "digest": digests,
                }
            )

    sets = materialize(
        texts.mapInArrow(
            compute_digests, "doc_id bigint, n_shingles bigint, digest binary"
        )
    )
    digest_counts = sets.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    with_counts = size_aware_join(
        sets, digest_counts.filter("copies > 1"), ["digest"], "left"
    ).fillna(1, "copies")
    return with_counts.select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id"), "copies"
    )


def _build_frequency_sketch(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Build a fixed-size sketch that maps the low bits of a shingle hash to a frequency level (0 is rarest).

    Only repeats within a batch are counted and summed over the corpus, so the many unique shingles do not
    inflate the buckets. The sketch only affects prefix selection, never which links are found.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_SKETCH_SIZE, np.int64)
        for _, sets in _iter_shingle_set_batches(batches, similarity):
            tokens = np.concatenate(sets).view(np.int64)
            tokens.sort()
            np.add.at(
                counts,
                tokens[1:][tokens[1:] == tokens[:-1]] & (_FREQUENCY_SKETCH_SIZE - 1),
                1,
            )
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": buckets.astype(np.int32), "repeats": counts[buckets]}
        )

    level = F.floor(F.log2(F.sum("repeats"))).cast("tinyint").alias("level")
    by_bucket = texts.mapInArrow(count_repeats, "cell int, repeats bigint").groupBy(
        "cell"
    )
    bucket_levels = by_bucket.agg(level).filter("level > 0").toArrow()
    sketch = np.zeros(_FREQUENCY_SKETCH_SIZE, np.int8)
    sketch[bucket_levels["cell"].to_numpy()] = bucket_levels["level"].to_numpy()
    return sketch


def _find_shared_prefix_tokens(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``token`` for each prefix token that is also in another set's prefix."""
    sketch = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts, similarity)
    )

    def select_prefix(tokens: np.ndarray) -> np.ndarray:
        prefix_length = (
            len(tokens)
            - similarity.least_overlap(len(tokens))
            + 1
            + len(tokens) // _SHINGLES_PER_SPARE_TOKEN
        )
        return tokens[
            np.argsort(
                sketch.value.take(tokens & (_FREQUENCY_SKETCH_SIZE - 1)), kind="stable"
            )[:prefix_length]
        ]

    def emit_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_set_batches(batches, similarity):
            prefixes = [select_prefix(tokens.view(np.int64)) for tokens in sets]
            prefix_lengths = list(map(len, prefixes))
            tokens, token_doc_ids = np.concatenate(prefixes), np.repeat(
                doc_ids, prefix_lengths
            )
            columns = {
                "token": tokens,
                "doc_id": token_doc_ids,
                "n_shingles": np.repeat(list(map(len, sets)), prefix_lengths),
            }
            yield pa.record_batch(columns | flag_shared_keys(tokens, token_doc_ids))

    schema = "token bigint, doc_id bigint, n_shingles bigint, known boolean, announces boolean"
    return filter_shared_keys(
        map_in_fixed_batches(texts, emit_prefix_tokens, schema), "token"
    )


def _compute_salt_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the number of salt buckets (``parts``) for each key that needs more than one."""
    parts = F.ceil(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT) / GROUP_WEIGHT)
    return df.groupBy(key).agg(parts.alias("parts")).filter("parts > 1")


def _salt(key: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", key), F.nvl("parts", F.lit(1)))


def _meets_overlap_bound(similarity: SimilarityConfig) -> Column:
    """Build an aggregate that checks whether a set shares enough prefix tokens (one per row) to have a link."""
    min_match_size = F.floor(F.col("n_shingles") * similarity.percent / 100)
    return (F.count("*") > F.floor(min_match_size / _SHINGLES_PER_SPARE_TOKEN)).alias(
        "enough"
    )


def _assign_groups(tokens: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document a ``group`` by the most common ``leader`` (minimum ``doc_id``) of its prefix tokens."""
    leaders = tokens.groupBy("token").agg(F.min("doc_id").alias("leader"))
    by_doc = salted_join(tokens, leaders, ["token"], "inner").groupBy(
        "doc_id", "n_shingles"
    )
    leader = F.mode("leader", deterministic=True).alias("leader")
    clusters = materialize(
        by_doc.agg(leader, _meets_overlap_bound(similarity))
        .filter("enough")
        .drop("enough")
    )
    with_salt_counts = size_aware_join(
        clusters, _compute_salt_counts(clusters, "leader"), ["leader"], "left"
    )
    return with_salt_counts.select(
        "doc_id", "n_shingles", F.xxhash64("leader", _salt("leader")).alias("group")
    )


def _find_candidate_groups(
    queries: DataFrame, tokens: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the groups, other than its own, in which each query may link to a document of higher ``rank``.

    ``tokens`` holds prefix tokens with their document's group (``home``) and rank. ``queries`` is a subset of its rows.
    """
    matrix = tokens.groupBy("token", F.col("home").alias("group")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("rank").alias("highest"),
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    length_filter = (100 * F.col("largest") >= percent * size) & (
        100 * size >= percent * F.col("smallest")
    )
    rank_filter = (F.col("group") != F.col("home")) & (F.col("highest") > F.col("rank"))
    candidates = salted_join(queries, matrix, ["token"], "inner").filter(
        rank_filter & length_filter
    )
    bounds = candidates.groupBy("doc_id", "n_shingles", "group").agg(
        _meets_overlap_bound(similarity)
    )
    return bounds.filter("enough").drop("enough")


def _find_top_candidate_groups(tokens: DataFrame) -> DataFrame:
    """For each document, return the group with the highest count of any one of its tokens, unless that is its own group."""
    token_counts = tokens.groupBy("token", F.col("home").alias("group")).agg(
        F.count("*").alias("holders")
    )
    top_groups = token_counts.groupBy("token").agg(
        F.max(F.struct("holders", "group")).alias("cell")
    )
    by_doc = salted_join(tokens, top_groups, ["token"], "inner").groupBy(
        "doc_id", "n_shingles", "home"
    )
    return (
        by_doc.agg(F.max("cell")["group"].alias("group"))
        .filter(F.col("group") != F.col("home"))
        .drop("home")
    )


def _find_cross_component_groups(
    tokens: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the groups in which each document may link to another component. The smaller component probes the larger."""
    labelled = tokens.join(components, "doc_id", "left").withColumn(
        "component_id", F.nvl("component_id", "doc_id")
    )
    component_sizes = components.groupBy("component_id").agg(
        F.count("*").alias("followers")
    )
    with_sizes = size_aware_join(
        labelled, component_sizes, ["component_id"], "left"
    ).fillna(0, "followers")
    ranked = materialize(
        with_sizes.select(
            *tokens.columns, F.struct("followers", "component_id").alias("rank")
        )
    )
    max_ranks = ranked.groupBy("token").agg(F.max("rank").alias("top"))
    queries = salted_join(ranked, max_ranks, ["token"], "inner").filter(
        F.col("rank") < F.col("top")
    )
    return _find_candidate_groups(materialize(queries.drop("top")), ranked, similarity)


def _build_comparison_blocks(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Assign documents to comparison blocks (``meeting``), each with all of a group's members and one batch of its queries."""
    all_docs = members.withColumn("is_member", F.lit(True)).unionByName(
        queries.withColumn("is_member", F.lit(False))
    )
    all_block_ids = F.sequence(F.lit(0).cast("bigint"), F.nvl("parts", F.lit(1)) - 1)
    block_ids = F.when(F.col("is_member"), all_block_ids).otherwise(
        F.array(_salt("group"))
    )
    return size_aware_join(
        all_docs, _compute_salt_counts(queries, "group"), ["group"], "left"
    ).select("doc_id", "group", F.explode(block_ids).alias("meeting"), "is_member")


def _compare_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the link count and minimum reachable id of each document that has links in this block."""
    block = block.sort_by([("is_member", "descending")])
    doc_ids = block["doc_id"].to_numpy()
    copies = block["copies"].to_numpy()
    n_members = int(block["is_member"].to_numpy().sum())
    sets = [
        tokens
        for batch in iter_blocks(block.to_batches())
        for tokens in similarity.shingle_sets(batch["text"])
    ]

    # Compare members with each other only in the group's first block.
    first_query = 0 if block["meeting"][0].as_py() == 0 else n_members
    adjacency = np.zeros((len(sets), n_members), bool)
    adjacency[first_query:] = ShingleSetGroup(sets[:n_members]).links(
        sets[first_query:], similarity
    )
    np.fill_diagonal(adjacency, False)

    n_links = np.einsum("qm,m->q", adjacency, copies[:n_members])
    n_links[:n_members] += np.einsum(
        "qm,q->m", adjacency[n_members:], copies[n_members:]
    )
    columns = {
        "doc_id": doc_ids,
        "reaches": find_local_components(adjacency, doc_ids),
        "n_links": n_links,
    }
    return pa.table({name: column[n_links > 0] for name, column in columns.items()})


def _count_links(
    tokens: DataFrame,
    members: DataFrame,
    compare_fn: CompareFn,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for linked sets. Each pair of groups is probed in one direction only."""
    ranked = tokens.withColumn("rank", F.col("home"))
    block_results = compare_fn(
        _build_comparison_blocks(
            members, materialize(_find_candidate_groups(ranked, ranked, similarity))
        )
    )
    components = connected_components(block_results.select("doc_id", "reaches"))
    return (
        block_results.groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "doc_id", "left")
    )


def _find_components(
    tokens: DataFrame,
    members: DataFrame,
    compare_fn: CompareFn,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``component_id`` for linked sets, without searching for links between sets that are already connected."""
    first_pass = compare_fn(
        _build_comparison_blocks(
            members, materialize(_find_top_candidate_groups(tokens))
        )
    )
    components = connected_components(first_pass.select("doc_id", "reaches"))
    queries = materialize(_find_cross_component_groups(tokens, components, similarity))
    candidate_members = size_aware_join(
        members, queries.select("group").distinct(), ["group"], "semi"
    )
    # Skip block 0, since the first pass already compared each group's members with each other.
    second_pass = compare_fn(
        _build_comparison_blocks(candidate_members, queries).withColumn(
            "meeting", F.col("meeting") + 1
        )
    )
    return connected_components(
        components.union(second_pass.select("doc_id", "reaches"))
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the minimum id reachable by links) and ``n_links``.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, and much cheaper to
    compute when a document has many distinct near-duplicates.

    Text is split on ASCII whitespace and A to Z are lowercased. The similarity threshold is inclusive.
    Null texts and texts without words have an empty set and no links. Texts are never truncated.
    Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = select_document_texts(docs)
    sets = _group_identical_sets(texts, similarity)
    deduplicated = size_aware_join(
        texts, sets.filter("doc_id != set_id").select("doc_id"), ["doc_id"], "anti"
    )
    tokens = _find_shared_prefix_tokens(deduplicated, similarity)
    members = _assign_groups(tokens, similarity)
    tokens = materialize(
        tokens.join(members.select("doc_id", F.col("group").alias("home")), "doc_id")
    )

    def compare_blocks(blocks: DataFrame) -> DataFrame:
        block_texts = size_aware_join(
            texts,
            blocks.join(sets.select("doc_id", "copies"), "doc_id"),
            ["doc_id"],
            "inner",
        )
        return materialize(
            block_texts.groupBy("group", "meeting").applyInArrow(
                lambda block: _compare_block(block, similarity),
                "doc_id bigint, reaches bigint, n_links bigint",
            )
        )

    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id").alias("component_id"),
    ]
    if count_links:
        linked_sets = _count_links(tokens, members, compare_blocks, similarity)
        columns.append(
            (F.nvl("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    else:
        linked_sets = _find_components(tokens, members, compare_blocks, similarity)
    return size_aware_join(
        sets, linked_sets.withColumnRenamed("doc_id", "set_id"), ["set_id"], "left"
    ).select(*columns)
