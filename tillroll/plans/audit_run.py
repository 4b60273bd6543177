"""The audit run: every integrity audit over one warehouse, saved for later reading."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.audits import LAUNCH_DATE, Star, audit_constraints, warehouse_audit


@dataclass
class AuditResult:
    violations: DataFrame
    constraints: DataFrame
    output: str


def run_audits(
    star: Star, output: str, as_of: dt.date, launch: dt.date = LAUNCH_DATE, audited: str | None = None
) -> AuditResult:
    """Run the integrity audits and the declared-rule audit; save both under ``output``.

    Results that can't be saved beside their warehouse should name it: ``audited`` is its location,
    saved as the one row of ``warehouse``.
    """
    spark = star.sales.sparkSession
    root = output.rstrip("/")
    warehouse_audit(star, as_of, launch).coalesce(1).write.mode("overwrite").parquet(f"{root}/violations")
    if audited is not None:
        spark.createDataFrame([(audited, as_of)], "location string, as_of date").coalesce(1).write.json(f"{root}/warehouse")
    audit_constraints(star).coalesce(1).write.mode("overwrite").parquet(f"{root}/constraints")
    return AuditResult(
        violations=spark.read.parquet(f"{root}/violations"),
        constraints=spark.read.parquet(f"{root}/constraints"),
        output=root,
    )
