"""Each query against a DuckDB statement of its result, on the sample and odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so these runs
also cover replayed copies, broken arrays, bad targets and weights, dirty feed
lines and defective stored trees.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from infogrove.operators import impurity, metrics, points, splits
from infogrove.plans import evaluation, loading, reports, scoring
from infogrove.sources import text
from infogrove.streaming import jobs as streaming
from tests.helpers import table

TABLES = ["points", "tsv_lines", "predictions", "trees", "fit_requests"]

CASES = {
    "labeled_points": (reports.labeled_points, points.LABELED_POINTS_SQL),
    "validate_points": (reports.validate_points, points.VALIDATE_POINTS_SQL),
    "point_error_summary": (reports.point_error_summary, points.POINT_ERROR_SUMMARY_SQL),
    "feature_width_profile": (reports.feature_width_profile, points.FEATURE_WIDTH_PROFILE_SQL),
    "node_stats": (reports.node_stats, points.NODE_STATS_SQL),
    "leaf_decision": (reports.leaf_decision, points.LEAF_DECISION_SQL),
    "class_weights": (reports.class_weights, impurity.CLASS_WEIGHTS_SQL),
    "class_weights_by_segment": (reports.class_weights_by_segment,
                                 impurity.CLASS_WEIGHTS_BY_SEGMENT_SQL),
    "class_weights_by_month": (reports.class_weights_by_month,
                               impurity.CLASS_WEIGHTS_BY_MONTH_SQL),
    "entropy": (reports.entropy, impurity.ENTROPY_SQL),
    "entropy_all_classes": (reports.entropy_all_classes, impurity.ENTROPY_ALL_CLASSES_SQL),
    "branch_entropy": (reports.branch_entropy, impurity.BRANCH_ENTROPY_SQL),
    "conditional_entropy_by_segment": (reports.conditional_entropy_by_segment,
                                       impurity.CONDITIONAL_ENTROPY_BY_SEGMENT_SQL),
    "information_gain_by_segment": (reports.information_gain_by_segment,
                                    impurity.INFORMATION_GAIN_BY_SEGMENT_SQL),
    "feature_distribution": (reports.feature_distribution, splits.FEATURE_DISTRIBUTION_SQL),
    "split_candidates": (reports.split_candidates, splits.SPLIT_CANDIDATES_SQL),
    "split_gains": (reports.split_gains, splits.SPLIT_GAINS_SQL),
    "best_threshold": (reports.best_threshold, splits.BEST_THRESHOLD_SQL),
    "best_threshold_fixed_parent": (reports.best_threshold_fixed_parent,
                                    splits.BEST_THRESHOLD_FIXED_PARENT_SQL),
    "best_split": (reports.best_split, splits.BEST_SPLIT_SQL),
    "root_children_stats": (reports.root_children_stats, splits.ROOT_CHILDREN_STATS_SQL),
    "split_candidate_counts": (reports.split_candidate_counts, splits.SPLIT_CANDIDATE_COUNTS_SQL),
    "read_labeled_tsv": (loading.read_labeled_tsv, text.READ_LABELED_TSV_SQL),
    "load_labeled_text": (loading.load_labeled_text, text.LOAD_LABELED_TEXT_SQL),
    "load_error_summary": (loading.load_error_summary, text.LOAD_ERROR_SUMMARY_SQL),
    "score_feed_lines": (loading.score_feed_lines, scoring.SCORE_FEED_LINES_SQL),
    "validate_trees": (scoring.validate_trees, scoring.VALIDATE_TREES_SQL),
    "tree_nodes": (scoring.tree_nodes, scoring.TREE_NODES_SQL),
    "predict": (scoring.predict, scoring.PREDICT_SQL),
    "predict_leaf": (scoring.predict_leaf, scoring.PREDICT_LEAF_SQL),
    "split_rows": (scoring.split_rows, scoring.SPLIT_ROWS_SQL),
    "leaf_stats": (scoring.leaf_stats, scoring.LEAF_STATS_SQL),
    "misclassified_points": (scoring.misclassified_points, scoring.MISCLASSIFIED_POINTS_SQL),
    "evaluate_stored_trees": (scoring.evaluate_stored_trees, scoring.EVALUATE_STORED_TREES_SQL),
    "align_predictions": (evaluation.align_predictions, metrics.ALIGN_PREDICTIONS_SQL),
    "confusion_counts": (evaluation.confusion_counts, metrics.CONFUSION_COUNTS_SQL),
    "precision_recall": (evaluation.precision_recall, metrics.PRECISION_RECALL_SQL),
    "merge_predictions": (evaluation.merge_predictions, metrics.MERGE_PREDICTIONS_SQL),
    "evaluate_predictions": (evaluation.evaluate_predictions, metrics.EVALUATE_PREDICTIONS_SQL),
    "confusion_by_dataset": (evaluation.confusion_by_dataset, metrics.CONFUSION_BY_DATASET_SQL),
    "confusion_by_segment": (evaluation.confusion_by_segment, metrics.CONFUSION_BY_SEGMENT_SQL),
    "streaming_score_points": (streaming.streaming_score_points, scoring.PREDICT_SQL),
    "streaming_class_weights": (streaming.streaming_class_weights, impurity.CLASS_WEIGHTS_SQL),
    "streaming_entropy": (streaming.streaming_entropy, impurity.ENTROPY_SQL),
    "streaming_confusion_counts": (streaming.streaming_confusion_counts,
                                   metrics.EVALUATE_PREDICTIONS_SQL),
    "streaming_load_labeled_text": (streaming.streaming_load_labeled_text,
                                    text.LOAD_LABELED_TEXT_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, sample, name):
    folder = os.path.join(data_root, sample)
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duck(folder).sql(sql)
    assert got.columns == expected.columns
    assert table(got.collect()) == table(expected.fetchall())
