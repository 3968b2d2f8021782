"""End-to-end jobs: each reads the tables of a data folder and returns one report.

A data folder holds one Parquet table per name (``traffic_log.parquet``,
``web_requests.parquet``, ``scan_targets.parquet``, ``predict_requests.parquet``). Jobs
that write (clean tables, snapshots, models) keep their output below the cluster's shared
checkpoint folder, named after the input they came from.
"""

from datetime import datetime, timezone

# Reference instant of the example jobs: the end of the March 2026 reporting month.
REPORT_AS_OF = datetime(2026, 3, 31, tzinfo=timezone.utc)
# Start of its last week, from which forecasts and retrained classifiers look ahead.
FORECAST_AS_OF = datetime(2026, 3, 24, tzinfo=timezone.utc)
