"""Registry of the jobs available from the command line, grouped by topic."""

from podiumcast.plans import (
    audits,
    ballots,
    boards,
    careers,
    cleaning,
    diagnostics,
    estimates,
    evaluation,
    exports,
    features,
    forecasts,
    ingest,
    labels,
    rebuild,
    refresh,
    steps,
    training,
)
from podiumcast.streaming import downloads, standings, statistics

JOBS_BY_TOPIC = {
    "Raw files": [
        ingest.land_season_files,
        ingest.scan_player_files,
        ingest.scan_team_files,
        ingest.season_file_audit,
        ingest.season_calendar,
        ingest.missing_season_downloads,
    ],
    "Ballots": [
        ballots.extract_ballots,
        ballots.ballot_table_cells,
        ballots.ballot_page_outcomes,
        ballots.name_lookup,
        ballots.resolved_ballot_rows,
        ballots.unmatched_ballot_names,
        ballots.resolve_names_by_roster,
        ballots.suggest_name_matches,
        ballots.vote_source_disagreements,
    ],
    "Cleaning": [
        cleaning.clean_player_files,
        cleaning.clean_team_files,
        cleaning.delivered_players,
        cleaning.clean_players,
        cleaning.clean_teams,
        cleaning.metric_scaling_stats,
        cleaning.impute_player_metrics,
        cleaning.approx_median_impute,
        cleaning.point_in_time_scaling,
    ],
    "Features and labels": [
        features.build_features,
        features.build_features_without_votes,
        features.unimputed_scores,
        features.training_matrix,
        careers.prior_season_features,
        labels.podium_labels,
        labels.full_labels,
        labels.full_labels_manual,
        labels.read_class_maps,
        labels.encode_labels,
        rebuild.rebuild_from_raw,
    ],
    "Shortlists": [
        boards.contender_board,
        rebuild.board_from_stored_tables,
        boards.vote_free_contenders,
        boards.ballot_seasons,
        boards.answer_board_requests,
        boards.shortlist_changes,
        boards.similar_past_contenders,
    ],
    "Models and forecasts": [
        training.train_award_model,
        training.likeliest_classes,
        training.feature_importance,
        training.fit_composite_weights,
        forecasts.forecast_season,
        forecasts.ranked_forecast,
        forecasts.winner_pick,
        forecasts.predict_podium,
        forecasts.forecast_before_vote,
        forecasts.forecast_from_manual_labels,
        forecasts.per_league_forecast,
        forecasts.shortlist_size_sweep,
        forecasts.balance_podium_probabilities,
        forecasts.explain_forecast,
        rebuild.forecast_from_raw,
        rebuild.report_from_stored_tables,
    ],
    "Evaluation": [
        evaluation.walk_forward_backtest,
        evaluation.historical_accuracy,
        evaluation.cross_validate_model,
        evaluation.forecast_calibration,
        evaluation.tune_model,
        evaluation.boosting_loss_curve,
        diagnostics.shortlist_recall,
        diagnostics.baseline_pick_accuracy,
        diagnostics.training_class_balance,
        diagnostics.feature_label_correlation,
        diagnostics.feature_drift,
    ],
    "Data quality and summaries": [
        audits.validate_player_rows,
        audits.key_repeat_audit,
        audits.join_coverage_audit,
        audits.ballot_completeness_audit,
        audits.season_metric_profile,
        labels.label_reconciliation,
        careers.career_award_summary,
        careers.race_margins,
        estimates.approx_season_quantiles,
        estimates.approx_distinct_players,
        estimates.approx_score_percentiles,
    ],
    "Refreshes and exports": [
        refresh.upsert_player_seasons,
        refresh.merge_ballots_into_votes,
        refresh.refresh_team_seasons,
        refresh.refresh_features_incrementally,
        exports.csv_round_trip,
        exports.export_votes,
        exports.export_teams,
        exports.export_players_by_season,
    ],
    "Streams": [
        downloads.stream_season_files,
        downloads.stream_extract_ballots,
        statistics.stream_current_players,
        statistics.stream_player_team_join,
        statistics.stream_download_health,
        standings.stream_podium_labels,
        standings.stream_contender_board,
        standings.stream_forecast,
    ],
    "Single steps": [
        steps.visible_ballot_rows,
        steps.commented_ballot_rows,
        steps.ballot_headers,
        steps.ballot_texts,
        steps.ballot_counts,
        steps.all_player_rows,
        steps.filled_player_records,
        steps.standardized_box_scores,
        steps.players_with_teams,
        steps.players_with_votes,
        steps.players_before_the_vote,
        steps.team_win_percentages,
        steps.player_norms,
        steps.player_scores,
        steps.longest_shortlists,
        steps.player_labels,
        steps.labelled_scores,
        steps.class_sizes_by_map,
        steps.target_season_players,
        steps.earlier_labels,
        steps.scoring_matrix,
        steps.contender_probabilities,
        steps.training_fit,
        steps.forecast_breakdown,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
