"""Run one job over a warehouse folder from the command line.

    python -m epiclime seasonal_analysis /warehouse --show 20
    python -m epiclime --list

The session comes from the environment (``spark-submit`` or a local
default); outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiclime.plans import feeds, reporting, seasonal, surveillance
from epiclime.streaming import jobs as streams
from epiclime.streaming import summaries

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "seasonal_analysis": seasonal.seasonal_analysis_job,
    "hourly_seasonal_analysis": seasonal.hourly_seasonal_analysis_job,
    "disease_history_snapshot": seasonal.disease_history_snapshot_job,
    "disease_profile": seasonal.disease_profile_job,
    "weather_clean": seasonal.weather_clean_job,
    "weather_profile": seasonal.weather_profile_job,
    "weather_with_history": seasonal.weather_with_history_job,
    "weather_bloom_prefilter": seasonal.weather_bloom_prefilter_job,
    "country_bloom_sketch": seasonal.country_bloom_sketch_job,
    "weather_message_quarantine": seasonal.weather_message_quarantine_job,
    "disease_message_quarantine": seasonal.disease_message_quarantine_job,
    "late_weather_by_batch": seasonal.late_weather_by_batch_job,
    "raw_to_results": feeds.raw_to_results_job,
    "case_feed_ingest": feeds.case_feed_ingest_job,
    "weather_feed_ingest": feeds.weather_feed_ingest_job,
    "provider_response_quarantine": feeds.provider_response_quarantine_job,
    "seasonal_enrichment_stream": streams.seasonal_enrichment_stream_job,
    "weather_monitor_stream": streams.weather_monitor_stream_job,
    "disease_monitor_stream": streams.disease_monitor_stream_job,
    "weather_feed_stream": streams.weather_feed_stream_job,
    "case_feed_stream": streams.case_feed_stream_job,
    "kpi_summary": reporting.kpi_summary_job,
    "country_map_summary": reporting.country_map_summary_job,
    "infection_by_country": reporting.infection_by_country_job,
    "infection_by_disease": reporting.infection_by_disease_job,
    "humidity_distribution": reporting.humidity_distribution_job,
    "season_share": reporting.season_share_job,
    "country_list": reporting.country_list_job,
    "latest_results": reporting.latest_results_job,
    "report_table": reporting.report_table_job,
    "country_coverage": reporting.country_coverage_job,
    "weather_infection_correlation": reporting.weather_infection_correlation_job,
    "current_status": surveillance.current_status_job,
    "result_log_without_retries": surveillance.result_log_without_retries_job,
    "weather_feed_gaps": surveillance.weather_feed_gaps_job,
    "disease_history_drift": surveillance.disease_history_drift_job,
    "case_weather_exposure": surveillance.case_weather_exposure_job,
    "infection_rate_forecast": surveillance.infection_rate_forecast_job,
    "weather_prefilter_stream": streams.weather_prefilter_stream_job,
    "live_history_enrichment": streams.live_history_enrichment_job,
    "result_log_summary": summaries.result_log_summary_job,
    "outbreak_periods": surveillance.outbreak_periods_job,
    "country_name_mismatches": surveillance.country_name_mismatches_job,
    "dashboard_page": reporting.dashboard_page_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m epiclime", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("warehouse", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.warehouse:
        parser.error("a warehouse folder is required")
    spark = SparkSession.builder.appName(f"epiclime-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.warehouse)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
