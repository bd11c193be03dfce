"""logtide: change-data-capture analytics on Spark.

Reads MySQL binary log files (archived or arriving), decodes their row
events across the cluster, versions table layouts, names columns from a
catalog, and exports change tables with manifests, lag statistics and GTID
coverage. Every operator is a plain ``DataFrame -> DataFrame`` function;
the jobs in :mod:`logtide.plans` compose them over Parquet tables.
"""

__version__ = "0.1.0"
