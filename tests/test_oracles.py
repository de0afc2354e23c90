"""Each deterministic job agrees with its reference SQL (DuckDB) at sf0.01."""

import pytest

from compare import rows_equal
from conftest import duck
from lexiwatch.plans import profile, runs, serving, spam

CASES = {
    "column_profile": (profile.column_profile, profile.COLUMN_PROFILE_SQL),
    "duplicate_counts": (profile.duplicate_counts, profile.DUPLICATE_COUNTS_SQL),
    "label_distribution": (profile.label_distribution, profile.LABEL_DISTRIBUTION_SQL),
    "length_summary": (profile.length_summary, profile.LENGTH_SUMMARY_SQL),
    "length_by_label": (profile.length_by_label, profile.LENGTH_BY_LABEL_SQL),
    "length_histogram": (profile.length_histogram, profile.LENGTH_HISTOGRAM_SQL),
    "length_outliers": (profile.length_outliers, profile.LENGTH_OUTLIERS_SQL),
    "example_per_label": (profile.example_per_label, profile.EXAMPLE_PER_LABEL_SQL),
    "split_summary": (profile.split_summary, profile.SPLIT_SUMMARY_SQL),
    "sample_exact": (profile.sample_exact, profile.SAMPLE_EXACT_SQL),
    "unknown_spam_labels": (spam.unknown_spam_labels, spam.UNKNOWN_SPAM_LABELS_SQL),
    "stratified_split": (spam.stratified_split, spam.STRATIFIED_SPLIT_SQL),
    "decide_label": (serving.decide_label, serving.DECIDE_LABEL_SQL),
    "prediction_confidence": (serving.prediction_confidence, serving.PREDICTION_CONFIDENCE_SQL),
    "last_n_window": (serving.last_n_window, serving.LAST_N_WINDOW_SQL),
    "prediction_stats": (serving.prediction_stats, serving.PREDICTION_STATS_SQL),
    "rolling_prediction_stats": (serving.rolling_prediction_stats, serving.ROLLING_PREDICTION_STATS_SQL),
    "low_confidence_alerts": (serving.low_confidence_alerts, serving.LOW_CONFIDENCE_ALERTS_SQL),
    "ratio_alerts": (serving.ratio_alerts, serving.RATIO_ALERTS_SQL),
    "recent_alerts": (serving.recent_alerts, serving.RECENT_ALERTS_SQL),
    "production_run": (runs.production_run, runs.PRODUCTION_RUN_SQL),
    "training_history": (runs.training_history, runs.TRAINING_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    con = duck(sf001)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    rows_equal(df.collect(), rel.fetchall(), cols)
