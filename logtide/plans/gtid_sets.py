"""Jobs over the GTID set tables (``gtid_sets``, ``gtid_additions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import gtid
from logtide.session import new_work_dir
from logtide.sources.tables import read_table


def _sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gtid_sets")


def gtid_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged intervals of each well-formed set; null and malformed sets are quarantined."""
    sets = _sets(spark, base_dir)
    out = new_work_dir(spark, "gtid-quarantine")
    gtid.quarantine(sets).write.mode("overwrite").parquet(f"{out}/quarantine")
    return gtid.gtid_intervals(sets).select("set_id", "uuid", "first", "last")


def gtid_format_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets(spark, base_dir)
    ok = gtid.parse_sets(sets).filter("well_formed")
    return gtid.gtid_format(gtid.gtid_intervals(sets), ok)


def gtid_add_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets(spark, base_dir)
    additions = read_table(spark, base_dir, "gtid_additions")
    return gtid.gtid_add(gtid.gtid_intervals(sets), sets, additions).select("set_id", "uuid", "first", "last")


def gtid_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets(spark, base_dir)
    additions = read_table(spark, base_dir, "gtid_additions")
    return gtid.gtid_replace(gtid.gtid_intervals(sets), sets, additions).select("set_id", "uuid", "first", "last")


def gtid_contained_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets(spark, base_dir)
    return gtid.gtid_contained(gtid.gtid_intervals(sets), gtid.consecutive_pairs(sets))


def gtid_equal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets(spark, base_dir)
    return gtid.gtid_equal(gtid.gtid_intervals(sets), gtid.consecutive_pairs(sets))
