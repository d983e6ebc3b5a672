"""Resolve the names printed on ballots to player ids by exact, normalised or fuzzy matching."""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import RACE_KEY
from podiumcast.functions.names import normalize_name
from podiumcast.operators.joins import lookup_join, size_aware_join
from podiumcast.operators.selection import union_by_name
from podiumcast.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = 6
# A signature shared by more directory names than this is refined further before use as a join key.
NAMES_PER_SIGNATURE = 16


def build_name_lookup(directory: DataFrame) -> DataFrame:
    """Return one row per league and non-empty name. Duplicate names resolve to the last directory entry."""
    return (
        directory.filter(F.col("full_name") != "")
        .groupBy("league_id", "full_name")
        .agg(
            F.max_by("player_id", "entry_id").alias("player_id"),
            F.count("*").alias("n_entries"),
            F.count_distinct("player_id").alias("n_players"),
        )
    )


def resolve_player_ids(ballots: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``player_id`` by exact match on league and ``printed_name``. Unmatched names get null."""
    ids_df = lookup_df.select(
        "league_id", F.col("full_name").alias("printed_name"), "player_id"
    )
    joined_df = lookup_join(ballots, ids_df, ["league_id", "printed_name"])
    return joined_df.select(*ballots.columns, "player_id")


def resolve_by_roster(
    ballots: DataFrame, directory: DataFrame, roster: DataFrame
) -> DataFrame:
    """Add ``player_id``, ``n_candidates`` and ``played`` by matching normalised names.

    When players share a name, prefer one on that season's ``roster``, then the last directory
    entry. Candidates are deduplicated per name before the join, so ballot rows never fan out.
    """
    name_key = ["league_id", "folded"]
    candidates_df = materialize(
        directory.withColumn("folded", normalize_name(F.col("full_name")))
        .groupBy(*name_key, "player_id")
        .agg(F.max("entry_id").alias("entry_id"))
    ).filter(F.col("folded").isNotNull())
    latest_player_id = F.max_by("player_id", "entry_id")
    lookup_df = candidates_df.groupBy(*name_key).agg(
        latest_player_id.alias("listed_id"), F.count("*").alias("n_candidates")
    )
    rostered_df = (
        candidates_df.join(roster, ["league_id", "player_id"])
        .groupBy(*RACE_KEY, "folded")
        .agg(latest_player_id.alias("playing_id"))
    )
    normalized_df = ballots.withColumn("folded", normalize_name(F.col("printed_name")))
    return lookup_join(
        lookup_join(normalized_df, lookup_df, name_key),
        rostered_df,
        [*RACE_KEY, "folded"],
    ).select(
        *ballots.columns,
        F.coalesce("playing_id", "listed_id").alias("player_id"),
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.col("playing_id").isNotNull().alias("played"),
    )


def _extend_signatures(
    names_df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Extend each row's ``signature`` once for every way of omitting two segments from its ``rest``.

    The omitted segments become the new ``rest``. ``length_deltas`` lists how edits may have changed their
    lengths. Segment boundaries are based on the length of the text before those edits.
    """
    variants = [
        f"named_struct('i', {i}, 'j', {j}, 'grown_i', {delta_i}, 'grown_j', {delta_j})"
        for i, j in combinations(range(_SEGMENTS), 2)
        for delta_i, delta_j in length_deltas
    ]
    text = F.col("rest")
    delta_i = F.col("grown_i")
    delta_j = F.col("grown_j")
    length = F.col("length") - delta_i - delta_j
    start_i, end_i, start_j, end_j = (
        F.floor(length * (F.col(segment) + offset) / _SEGMENTS).cast("int")
        for segment, offset in product("ij", (0, 1))
    )
    retained_parts = (
        F.substring(text, F.lit(1), start_i),
        F.substring(text, end_i + delta_i + 1, start_j - end_i),
        F.substring(text, end_j + delta_i + delta_j + 1, length - end_j),
    )
    omitted_text = F.concat(
        F.substring(text, start_i + 1, end_i + delta_i - start_i),
        F.substring(text, start_j + delta_i + 1, end_j + delta_j - start_j),
    )
    return (
        names_df.withColumn("length", F.length(text))
        .select("*", F.inline(F.expr(f"array({', '.join(variants)})")))
        .filter(
            (length > 0) & (end_i + delta_i >= start_i) & (end_j + delta_j >= start_j)
        )
        .withColumns(
            {
                "signature": F.xxhash64("signature", "i", "j", length, *retained_parts),
                "rest": omitted_text,
            }
        )
        .select(*names_df.columns)
    )


def name_candidates(printed_names: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Generate candidate (``printed_name``, ``full_name``) pairs per league, including all within two edits.

    Two edits affect at most two segments of a name, so a hash of the other segments serves as the
    blocking key. When many names share that signature, as with a common long first name, the edits lie
    in the omitted text. That text is then segmented in the same way, until few names share a signature
    or the remainder is so short that all of them match.
    """
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    join_keys = ["league_id", "signature"]
    length_deltas = [
        (a, b) for a, b in product(deltas, deltas) if abs(a) + abs(b) <= MAX_EDITS
    ]
    seed_signature = F.lit(0).cast("bigint").alias("signature")
    queries_df = printed_names.select(
        "league_id", "printed_name", F.col("printed_name").alias("rest"), seed_signature
    )
    index_df = lookup_df.select(
        "league_id",
        "full_name",
        "player_id",
        F.col("full_name").alias("rest"),
        seed_signature,
    )
    pair_dfs = []
    while True:
        queries_df, index_df = _extend_signatures(
            queries_df, length_deltas
        ), materialize(_extend_signatures(index_df, [(0, 0)]))
        block_sizes_df = (
            index_df.filter(F.length("rest") > MAX_EDITS).groupBy(*join_keys).count()
        )
        hot_keys_df = materialize(
            block_sizes_df.filter(F.col("count") > NAMES_PER_SIGNATURE).select(
                *join_keys
            )
        )
        pair_dfs.append(
            size_aware_join(
                lookup_join(index_df, hot_keys_df, join_keys, "left_anti"),
                queries_df.drop("rest"),
                join_keys,
                "inner",
            )
        )
        if hot_keys_df.isEmpty():
            return union_by_name(pair_dfs).drop("signature", "rest")
        queries_df, index_df = (
            materialize(lookup_join(df, hot_keys_df, join_keys, "left_semi"))
            for df in (queries_df, index_df)
        )


def near_names(printed_names: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return all (``printed_name``, ``full_name``) pairs per league with a Levenshtein distance of at most two."""
    distance = F.levenshtein("printed_name", "full_name", MAX_EDITS)
    return (
        name_candidates(printed_names, lookup_df)
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )
