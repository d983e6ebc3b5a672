"""Column names and domain constants shared by all jobs.

A *race* is one league's award vote in one season. Normalized metrics, podiums and shortlists are
computed per race; medians, standardization and training use data from all leagues.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RACE_KEY = ["league_id", "season"]
PLAYER_KEY = [*RACE_KEY, "player_id"]
TEAM_KEY = [*RACE_KEY, "team_id"]
PLAYER_IDENTITY = [*PLAYER_KEY, "player_name", "team_id"]

BOX_METRICS = ["pts", "reb", "ast"]
PLAYER_METRICS = [
    *BOX_METRICS,
    "stl",
    "blk",
    "fg_pct",
    "fg3_pct",
    "ft_pct",
    "mins",
    "gp",
    "ts_pct",
    "usg_pct",
]
TEAM_METRICS = ["w", "w_pct", "net_rating", "off_rating", "def_rating"]
VOTE_COUNTS = ["vote_points", "vote_first"]
SCORE_METRICS = [*BOX_METRICS, *VOTE_COUNTS]

BOX_NORMS = [f"{metric}_norm" for metric in BOX_METRICS]
VOTE_NORMS = [f"{metric}_norm" for metric in VOTE_COUNTS]
SCORE_COLUMNS = [*BOX_NORMS, *VOTE_NORMS, "composite_score"]

FEATURES = [*PLAYER_METRICS, *TEAM_METRICS, *VOTE_COUNTS, *SCORE_COLUMNS]
VOTE_FEATURES = [*VOTE_COUNTS, *VOTE_NORMS, "composite_score"]

# Class labels: 0 off the podium, 1 third, 2 runner-up, 3 winner. PROBABILITY_COLUMNS is indexed by class.
CLASSES = [0, 1, 2, 3]
RUNNER_UP = 2
WINNER = 3
PODIUM_SIZE = 3
PROBABILITY_COLUMNS = ["p_out", "p_third", "p_runner_up", "p_winner"]

DEFAULT_TOP_N = 5
MIN_TOP_N = 3
MAX_TOP_N = 10
SHORTLIST_SIZES = list(range(MIN_TOP_N, MAX_TOP_N + 1))

# Column types for derived tables. Columns not listed here default to double.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["league_id", "player_id", "team_id", "file_id", "page_id"], LongType()
    ),
    **dict.fromkeys(
        [
            "n_train",
            "n_valid",
            "n_delivered",
            "n_distinct",
            "n_incomplete",
            *VOTE_COUNTS,
        ],
        LongType(),
    ),
    **dict.fromkeys(
        ["record_no", "row_no", "mvp_class", "score_rank", "win_rank", "top_n"],
        IntegerType(),
    ),
    **dict.fromkeys(["trial_no", "max_depth", "rounds"], IntegerType()),
    **dict.fromkeys(["season", "oldest_season", "player_name", "error"], StringType()),
    **dict.fromkeys(["is_pick", "refreshed"], BooleanType()),
    **dict.fromkeys(
        ["fetched_at", "player_fetched_at", "team_fetched_at"], TimestampNTZType()
    ),
    "fetch_date": DateType(),
}


def build_schema(*columns: str) -> StructType:
    """Build the schema of a derived table from its column names."""
    return StructType(
        [
            StructField(column, _COLUMN_TYPES.get(column, DoubleType()))
            for column in columns
        ]
    )
