"""Check each SQL-expressible job against its reference query, using the small tables plus edge-case rows."""

import pytest

from podiumcast.plans import (
    audits,
    audits_sql,
    ballots,
    ballots_sql,
    boards,
    boards_sql,
    careers,
    careers_sql,
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    refresh,
    refresh_sql,
    steps,
    steps_sql,
)
from podiumcast.streaming import standings, standings_sql, statistics, statistics_sql
from tests.helpers import assert_matches_sql

STATEMENTS = {
    ingest.land_season_files: ingest_sql.STORED_FILES,
    ingest.season_calendar: ingest_sql.SEASON_CALENDAR,
    ingest.missing_season_downloads: ingest_sql.MISSING_DOWNLOADS,
    exports.csv_round_trip: exports_sql.EXPORTED_DIRECTORY,
    exports.export_votes: exports_sql.EXPORTED_VOTES,
    exports.export_teams: exports_sql.EXPORTED_TEAMS,
    exports.export_players_by_season: exports_sql.EXPORTED_PLAYERS,
    ballots.name_lookup: ballots_sql.NAME_LOOKUP,
    cleaning.clean_players: cleaning_sql.PROCESSED_PLAYERS,
    cleaning.clean_teams: cleaning_sql.PROCESSED_TEAMS,
    cleaning.metric_scaling_stats: cleaning_sql.SCALING_STATISTICS,
    cleaning.impute_player_metrics: cleaning_sql.IMPUTED_PLAYERS,
    cleaning.point_in_time_scaling: cleaning_sql.POINT_IN_TIME_PLAYERS,
    features.build_features: features_sql.FEATURE_TABLE,
    features.build_features_without_votes: features_sql.FEATURE_TABLE_WITHOUT_VOTES,
    features.unimputed_scores: features_sql.UNIMPUTED_SCORES,
    features.training_matrix: features_sql.TRAINING_SET,
    labels.podium_labels: labels_sql.PODIUM_LABELS,
    labels.full_labels: labels_sql.FULL_LABELS,
    labels.full_labels_manual: labels_sql.MANUAL_LABELS,
    labels.label_reconciliation: labels_sql.RECONCILED_LABELS,
    labels.read_class_maps: labels_sql.CLASS_MAP_ENTRIES,
    labels.encode_labels: labels_sql.ENCODED_LABELS,
    boards.contender_board: boards_sql.CONTENDER_BOARD,
    boards.vote_free_contenders: boards_sql.VOTE_FREE_BOARD,
    boards.ballot_seasons: boards_sql.BALLOT_SEASONS,
    boards.answer_board_requests: boards_sql.BOARD_RESPONSES,
    boards.shortlist_changes: boards_sql.SHORTLIST_CHANGES,
    diagnostics.shortlist_recall: diagnostics_sql.SHORTLIST_RECALL,
    diagnostics.baseline_pick_accuracy: diagnostics_sql.BASELINE_ACCURACY,
    diagnostics.training_class_balance: diagnostics_sql.CLASS_BALANCE,
    diagnostics.feature_label_correlation: diagnostics_sql.LABEL_CORRELATIONS,
    diagnostics.feature_drift: diagnostics_sql.FEATURE_DRIFT,
    audits.validate_player_rows: audits_sql.RULE_VIOLATIONS,
    audits.key_repeat_audit: audits_sql.DUPLICATE_KEYS,
    audits.join_coverage_audit: audits_sql.JOIN_COVERAGE,
    audits.ballot_completeness_audit: audits_sql.BALLOT_COMPLETENESS,
    audits.season_metric_profile: audits_sql.METRIC_PROFILE,
    careers.prior_season_features: careers_sql.PRIOR_SEASONS,
    careers.career_award_summary: careers_sql.CAREER_AWARDS,
    careers.race_margins: careers_sql.RACE_MARGINS,
    refresh.upsert_player_seasons: refresh_sql.UPSERTED_PLAYERS,
    refresh.refresh_team_seasons: refresh_sql.REFRESHED_TEAMS,
    refresh.refresh_features_incrementally: refresh_sql.REFRESHED_FEATURES,
    statistics.stream_current_players: statistics_sql.CURRENT_PLAYERS,
    statistics.stream_player_team_join: statistics_sql.PLAYER_TEAM_PAIRS,
    statistics.stream_download_health: statistics_sql.DOWNLOAD_HEALTH,
    standings.stream_podium_labels: standings_sql.LIVE_PODIUM,
    standings.stream_contender_board: standings_sql.LIVE_BOARD,
    cleaning.delivered_players: steps_sql.DELIVERED_PLAYERS,
    steps.standardized_box_scores: steps_sql.STANDARDIZED_BOX_SCORES,
    steps.players_with_teams: steps_sql.PLAYERS_WITH_TEAMS,
    steps.players_with_votes: steps_sql.PLAYERS_WITH_VOTES,
    steps.players_before_the_vote: steps_sql.PRE_VOTE_PLAYERS,
    steps.player_norms: steps_sql.PLAYER_NORMS,
    steps.player_scores: steps_sql.PLAYER_SCORES,
    steps.longest_shortlists: steps_sql.LONGEST_SHORTLISTS,
    steps.player_labels: steps_sql.PLAYER_LABELS,
    steps.labelled_scores: steps_sql.LABELLED_SCORES,
    steps.earlier_labels: steps_sql.EARLIER_LABELS,
    steps.target_season_players: steps_sql.TARGET_SEASON_PLAYERS,
    steps.scoring_matrix: steps_sql.SCORING_MATRIX,
    steps.team_win_percentages: steps_sql.TEAM_WIN_PERCENTAGES,
    steps.class_sizes_by_map: steps_sql.CLASS_SIZES_BY_MAP,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, dirty, job):
    assert_matches_sql(job(spark, dirty), dirty, STATEMENTS[job])


@pytest.mark.parametrize(
    "job",
    [
        features.build_features,
        boards.answer_board_requests,
        careers.career_award_summary,
    ],
)
def test_salting_hot_keys_preserves_results(spark, dirty, as_if_large, job):
    assert_matches_sql(job(spark, dirty), dirty, STATEMENTS[job])
