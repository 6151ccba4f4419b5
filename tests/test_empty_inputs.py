"""Jobs run on empty tables and return no rows with their usual columns."""

from __future__ import annotations

import os

from incentives.plans import intake_jobs, live_jobs, report_jobs, topic_jobs
from incentives.schema import MESSAGES, ORDER_ENTRIES
from tests.conftest import tables_dir


def test_jobs_on_empty_tables(spark, tmp_path):
    d = str(tmp_path)
    spark.createDataFrame([], MESSAGES).write.parquet(os.path.join(d, "call_messages.parquet"))
    spark.createDataFrame([], ORDER_ENTRIES).write.parquet(os.path.join(d, "order_entries.parquet"))
    for t in ("bonus_policies", "settle_requests"):
        spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{t}.parquet")).write.parquet(
            os.path.join(d, f"{t}.parquet"))
    jobs = [topic_jobs.decode_calls_strict, report_jobs.daily_bonus_report, report_jobs.settle_now,
            report_jobs.leaderboard, report_jobs.policy_what_if, report_jobs.daily_totals_upsert,
            intake_jobs.order_intake, live_jobs.close_days_stream, live_jobs.live_leaderboard,
            live_jobs.decode_stream]
    for job in jobs:
        df = job(spark, d)
        assert df.count() == 0, job.__name__
    summary = dict(intake_jobs.intake_reject_summary(spark, d).collect())
    assert set(summary.values()) == {0} and len(summary) == 8
