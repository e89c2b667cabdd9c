"""Structured Streaming jobs that incrementally update tables as new Parquet files arrive.

Every job has the signature `job(spark, data_dir, out_dir, pace)`. Its checkpoint and output tables
are stored in `out_dir`, so rerunning it with the same folder resumes from the checkpoint. Late data
that affects a result is never dropped: results are independent of micro-batch boundaries, arrival
order and restarts.
"""

from outreach.streaming.runner import CATCH_UP, Pace

__all__ = ["CATCH_UP", "Pace"]
