"""Orders against results: what was ordered and never done, and what was done without an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.operators import fact as fact_ops
from labtat.session import checkpoint_root
from labtat.sources.sinks import write_parquet


def order_reconciliation(orders: DataFrame, results: DataFrame, out_dir: str) -> DataFrame:
    """Write ``missing`` and ``extra`` tests under ``out_dir`` and return the sums per test.

    A specimen's tests are compared by count, over all of its orders together.
    Orders without a specimen match nothing: ``missing`` lists them one by one with
    their order.  A rerun replaces both lists.
    """
    checkpoint_root(orders.sparkSession)
    ordered = (orders.select("order_id", "specimen_id", "analyte_codes").distinct()
               .select(F.when(F.col("specimen_id").isNull(), F.col("order_id")).alias("order_id"), "specimen_id",
                       F.explode("analyte_codes").alias("analyte_code")).where("analyte_code is not null")
               .select("order_id", "specimen_id", "analyte_code", F.lit(1).alias("ordered"), F.lit(0).alias("reported")))
    reported = (fact_ops.distinct_results(results, ["result_id", "specimen_id", "analyte_code"])
                .select(F.lit(None).cast("long").alias("order_id"), "specimen_id", "analyte_code",
                        F.lit(0).alias("ordered"), F.lit(1).alias("reported")))
    # One grouping both counts and joins, and sums up a specimen or test before it is sent anywhere.
    matched = (ordered.unionByName(reported).groupBy("order_id", "specimen_id", "analyte_code")
               .agg(F.sum("ordered").alias("ordered"), F.sum("reported").alias("reported"))
               .withColumn("matched", F.least("ordered", "reported")).checkpoint())
    key, rest = ["order_id", "specimen_id", "analyte_code"], lambda c: F.col(c) - F.col("matched")
    write_parquet(matched.select(*key, rest("ordered").alias("missing")).where("missing > 0"), f"{out_dir}/missing")
    write_parquet(matched.select(*key[1:], rest("reported").alias("extra")).where("extra > 0"), f"{out_dir}/extra")
    return (matched.groupBy("analyte_code").agg(
        *(F.sum(c).alias(c) for c in ("ordered", "reported", "matched")),
        F.sum(rest("ordered")).alias("missing"), F.sum(rest("reported")).alias("extra"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("ordered")).otherwise(0)).alias("not_taken"))
        .orderBy("analyte_code"))
