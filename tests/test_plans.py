"""Physical plan checks: no Python in the hot paths, no shuffle of scored rows,
and scans that read only the columns and rows they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from infogrove.operators import points as pts, routing, splits
from infogrove.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_and_routing_stay_in_the_jvm(spark, small):
    points = read_table(spark, small, "points")
    clean = pts.validate_points(points)
    for df in [splits.best_split(clean), splits.split_gains(clean, rows_per_bucket=100)]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    trees = read_table(spark, small, "trees")
    rows = clean.select("point_id", "dataset", "features")
    scored = routing.predict_with_trees(rows, trees)
    plan = plan_of(scored)
    assert "Python" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_routing_adds_no_shuffle(spark, small):
    rows = read_table(spark, small, "points").select("point_id", "dataset", "features")
    trees = read_table(spark, small, "trees")
    plan = plan_of(routing.predict_with_trees(rows, trees))
    assert "Exchange hashpartitioning" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    points = read_table(spark, small, "points")
    df = points.where(F.col("dataset") == "card_auth_risk").select("point_id", "target")
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,card_auth_risk)]" in plan
    assert "ReadSchema: struct<point_id:bigint,dataset:string,target:int>" in plan


def test_class_weights_do_not_shuffle_features(spark, small):
    from infogrove.plans import reports
    plan = plan_of(reports.class_weights(spark, small))
    assert "first(features" not in plan and "first(target" in plan


def test_copies_are_sought_by_number_in_one_shuffle(spark):
    from infogrove.plans.training import single_by_dataset
    rows = [(1, "a", [1.0]), (2, "a", [2.0]), (1, "a", [1.0]), (3, "b", None)]
    single = single_by_dataset(spark.createDataFrame(rows, "point_id long, dataset string, features array<double>"))
    plan = plan_of(single)
    assert "Sort [point_id" in plan and plan.count("Exchange") == 1
    assert sorted(r.point_id for r in single.collect()) == [1, 2, 3]


def test_tree_datasets_reach_the_points_scan(spark, small):
    from infogrove.plans import scoring
    plan = plan_of(scoring.predict(spark, small))
    assert "PushedFilters: [In(dataset, [" in plan


def test_command_line_finds_every_job():
    import pytest
    from infogrove.__main__ import find_job
    from infogrove.plans import reports, training
    assert find_job("fit_tree") is training.fit_tree
    assert find_job("best_split") is reports.best_split
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_broadcast_guard_falls_back_beyond_its_bound(spark):
    from infogrove.sources.broadcast import bounded_broadcast, local_table
    df = spark.range(5).withColumnRenamed("id", "k")
    assert bounded_broadcast(df, max_rows=2) is df
    small = bounded_broadcast(df, max_rows=10)
    assert sorted(r.k for r in small.collect()) == list(range(5))
    big = spark.range(100).withColumnRenamed("id", "k")
    plan = plan_of(big.join(bounded_broadcast(df, max_rows=10), "k"))
    assert "BroadcastHashJoin" in plan
    assert local_table(spark, [(1,), (2,)], "k long", max_rows=1).count() == 2
