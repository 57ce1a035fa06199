"""Trees learned from the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.operators import splits
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH, TreeSpec, fit_trees
from infogrove.plans.training import _write_and_read
from infogrove.session import run_folder
from infogrove.sources.tables import read_table

RETURN_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "p_size", "p_retailprice", "s_acctbal",
                   "c_acctbal", "days_to_ship", "same_nation")


def sold_items(spark: SparkSession, folder: str) -> DataFrame:
    """One training row per sold item: ``features`` in the order of RETURN_FEATURES, ``target`` 1 if it came back.

    Items without their order, part, supplier or customer, or with an unknown
    return flag, feature or nation, are left out.
    """
    items, orders, parts, suppliers, customers = (
        read_table(spark, folder, name) for name in ("lineitem", "orders", "part", "supplier", "customer"))
    sold = (items.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(parts, F.col("l_partkey") == F.col("p_partkey"))
            .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
            .join(customers, F.col("o_custkey") == F.col("c_custkey"))
            .withColumn("days_to_ship", F.datediff("l_shipdate", "o_orderdate"))
            .withColumn("same_nation", (F.col("c_nationkey") == F.col("s_nationkey")).cast("int")))
    features = F.array(*[F.col(name).cast("double") for name in RETURN_FEATURES])
    known = F.col("l_returnflag").isNotNull() & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    return sold.withColumn("features", features).where(known).select(
        "features", (F.col("l_returnflag") == "R").cast("int").alias("target"), F.lit(1.0).alias("weight"))


def return_risk_tree(spark: SparkSession, folder: str, out: str | None = None,
                     rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A depth-4 tree that tells which kinds of sold items come back, with named features."""
    out = out or run_folder(spark, "return_risk_tree")
    rows = _write_and_read(sold_items(spark, folder).withColumn("tree", F.lit("returns")), f"{out}/items")
    nodes = fit_trees(rows, {"returns": TreeSpec(DEFAULT_MAX_DEPTH, len(RETURN_FEATURES))}, "tree", f"{out}/fit",
                      rows_per_bucket, rows_are_stored=True)
    names = F.array(*map(F.lit, RETURN_FEATURES))
    return _write_and_read(nodes.select("node_id", "depth", F.get(names, F.col("feature_index")).alias("feature"),
                                        "threshold", "value", "n_rows", "n_positive"), f"{out}/tree")
