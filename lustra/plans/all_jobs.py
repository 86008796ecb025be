"""All end-to-end jobs in one go."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lustra.model.service import Models
from lustra.plans import audit_jobs, model_reports_jobs
from lustra.session import ship_package

OUTCOME_COLUMNS = "job string, status string, rows_out bigint, duration_seconds double"


def run_jobs(spark: SparkSession, jobs: dict[str, tuple[Callable[[], DataFrame], str]]) -> DataFrame:
    """Run each job and report its outcome; a job that fails doesn't stop the others.

    ``jobs`` has for each name what runs the job, and the catalog table that it
    replaces, whose rows are counted. Jobs run side by side, so that one's short
    steps don't leave the cluster idle; those that replace the same table run in
    the given order.
    """
    by_table = defaultdict(list)
    for name, (_, table) in jobs.items():
        by_table[table].append(name)

    def run(name: str) -> tuple[str, str, int | None, float]:
        job, table = jobs[name]
        start = time.monotonic()
        try:
            job()
            status, rows = "OK", spark.table(table).count()
        except Exception as error:  # the outcome of this job alone
            status, rows = f"FAILED: {error}", None
        return name, status, rows, time.monotonic() - start

    with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
        done = {row[0]: row for rows in pool.map(lambda names: [run(n) for n in names], by_table.values()) for row in rows}
    return spark.createDataFrame([done[name] for name in jobs], OUTCOME_COLUMNS)


def run_all_jobs(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """The sales, review, invoice, integration and passenger jobs, with one call log and reply cache."""
    ship_package(spark)  # once, before several jobs need it
    return run_jobs(spark, {
        "sales_audit": (lambda: audit_jobs.sales_audit(spark, data_dir), "sales_audited"),
        "review_analysis": (lambda: model_reports_jobs.review_analysis(spark, data_dir, models), "reviews_enriched"),
        "invoice_intake": (lambda: model_reports_jobs.invoice_intake(spark, data_dir, models), "invoice_records"),
        "multisource_integration": (lambda: model_reports_jobs.multisource_integration(spark, data_dir, models), "sales_integrated"),
        "passenger_audit": (lambda: audit_jobs.passenger_audit(spark, data_dir), "passengers_audited"),
    })
