"""The repair run: a damaged warehouse is read, a sound one written elsewhere and audited."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.audits import LAUNCH_DATE, Star
from tillroll.operators.repair import repair
from tillroll.plans.audit_run import AuditResult, run_audits
from tillroll.sources.warehouse import overlap, read_star, write_star


@dataclass
class RepairResult:
    star: Star
    set_aside: DataFrame
    audits: AuditResult


def repair_warehouse(
    spark: SparkSession, damaged: str, output: str, as_of: dt.date, launch: dt.date = LAUNCH_DATE
) -> RepairResult:
    """Write the repaired tables of ``damaged`` to ``output``, which must be another location.

    The facts set aside go to ``_set_aside`` and the audit results to ``_audits`` beside the tables.
    """
    if overlap(spark, damaged, output):
        raise ValueError("the repaired warehouse must be written to a location other than the damaged one")
    repaired, root = repair(read_star(spark, damaged), as_of, launch), output.rstrip("/")
    repaired.set_aside.write.parquet(f"{root}/_set_aside")
    write_star(repaired.star, root)
    star = read_star(spark, root)
    return RepairResult(star, spark.read.parquet(f"{root}/_set_aside"), run_audits(star, f"{root}/_audits", as_of, launch))
