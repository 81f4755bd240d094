"""Laboratory turnaround analytics on Spark.

From extracts of specimens, results, test targets, collection sites and
quality-control (QC) runs, the package computes turnaround (TAT) against
per-test targets (the SLA), the effect of nearby QC failures, intake
volume over time, calibration what-ifs and data-quality audits.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job and nothing passes through the driver.

Sub-packages:

* ``sources``   - declared schemas, table readers, database reads, sinks, SQL views
* ``functions`` - column expressions: turnaround, shift, UTC buckets, exact rounding
* ``operators`` - the analytical operators (SLA, percentiles, QC, intake, checks, ...)
* ``plans``     - whole jobs over a folder of tables (ingest, report export, ...)
* ``streaming`` - Structured Streaming versions of ingest and live summaries
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
