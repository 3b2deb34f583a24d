"""Read-only jobs: each reads the stored tables of ``folder`` and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideflow.operators import approx, audit, bronze, entities, files, gold, messages, rides, settlement, validation
from rideflow.plans.layers import Layers
from rideflow.sources.tables import read_table


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers(read_table(spark, folder, "events_valid"))


# Messages -------------------------------------------------------------------

def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_messages(read_table(spark, folder, "messages"))


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    return messages.flatten_events(read_table(spark, folder, "messages"))


# Landed batches -------------------------------------------------------------

def normalize_raw_batch(spark: SparkSession, folder: str) -> DataFrame:
    rows = validation.normalize_raw_batch(read_table(spark, folder, "landed_events"))
    return rows.select("source_file", "event_id", "event_type", "event_ts", "raw_payload")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_events(read_table(spark, folder, "landed_events"))


def validation_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_summary_by_file(read_table(spark, folder, "landed_events"))


def skip_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.skip_loaded_files(read_table(spark, folder, "landed_events"),
                                    read_table(spark, folder, "events_valid"))


# Bronze ---------------------------------------------------------------------

def bronze_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.bronze_partition_counts(read_table(spark, folder, "events_valid"))


def event_lateness_daily(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.event_lateness_daily(read_table(spark, folder, "events_valid"))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_event_report(read_table(spark, folder, "events_valid"))


def dedup_latest_event(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder).latest


def extract_payload(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder).events


def payload_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.payload_unknown_keys(_layers(spark, folder).latest)


# Entities -------------------------------------------------------------------

def current_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return entities.current_vehicles(_layers(spark, folder).vehicles)


def current_riders(spark: SparkSession, folder: str) -> DataFrame:
    return entities.current_riders(_layers(spark, folder).riders)


def current_drivers(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return entities.current_drivers(layers.drivers, layers.vehicles)


def current_services(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return entities.current_services(layers.services, layers.fare_changes)


def driver_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return entities.driver_history_intervals(_layers(spark, folder).drivers)


def driver_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    return entities.driver_rating_changes(entities.driver_history_intervals(_layers(spark, folder).drivers))


def service_fare_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return entities.service_fare_timeline(_layers(spark, folder).fare_changes)


def fare_change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return entities.fare_change_chain_breaks(entities.service_fare_timeline(_layers(spark, folder).fare_changes))


def rides_with_fare_in_effect(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return entities.rides_with_fare_in_effect(layers.rides, entities.service_fare_timeline(layers.fare_changes))


def driver_daily_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return entities.driver_daily_with_profile(layers.driver_performance_daily,
                                              entities.driver_history_intervals(layers.drivers))


def orphan_ride_references(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return entities.orphan_ride_references(layers.rides, layers.riders, layers.drivers, layers.services)


# Rides and marts ------------------------------------------------------------

def hourly_ride_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return gold.hourly_ride_kpis(_layers(spark, folder).rides)


def monthly_service_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return gold.monthly_service_revenue(_layers(spark, folder).rides)


def rolling_7day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return gold.rolling_7day_kpis(_layers(spark, folder).daily_ride_kpis)


def top_drivers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return gold.top_drivers_daily(_layers(spark, folder).driver_performance_daily)


def ride_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return gold.ride_funnel_daily(layers.rides, layers.payments)


def ride_durations(spark: SparkSession, folder: str) -> DataFrame:
    return rides.ride_durations(_layers(spark, folder).rides)


def rides_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rides.rides_quality_flags(_layers(spark, folder).rides)


def pickup_grid_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rides.pickup_grid_hourly_demand(_layers(spark, folder).rides)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return rides.payment_reconciliation(layers.rides, layers.payments)


def rider_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rides.rider_spend_summary(_layers(spark, folder).payments)


def rider_weekly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return rides.rider_weekly_cohorts(_layers(spark, folder).rides)


def approx_distinct_riders_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_riders_daily(_layers(spark, folder).rides)


def approx_fare_quantiles_service_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_fare_quantiles_service_daily(_layers(spark, folder).rides)


def approx_wait_time_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_wait_time_quantiles_daily(_layers(spark, folder).rides)


def approx_top_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_pickup_cells(_layers(spark, folder).rides)


# Files ----------------------------------------------------------------------

def file_ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_ledger_state(read_table(spark, folder, "file_ledger"))


def file_processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_processing_latency(read_table(spark, folder, "file_ledger"))


def stuck_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.stuck_files(read_table(spark, folder, "file_ledger"))


def next_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.next_pending_files(read_table(spark, folder, "raw_objects"))


def unlisted_objects(spark: SparkSession, folder: str) -> DataFrame:
    return files.unlisted_objects(read_table(spark, folder, "raw_objects"), read_table(spark, folder, "file_ledger"))


def hourly_payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rides.hourly_payment_method_mix(_layers(spark, folder).payments)


def driver_utilisation_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rides.driver_utilisation_daily(_layers(spark, folder).rides)


def rider_first_ride_funnel(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return rides.rider_first_ride_funnel(layers.riders, layers.rides, layers.payments)


def service_fare_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    timeline = entities.service_fare_timeline(layers.fare_changes)
    return rides.service_fare_vs_actual(
        entities.rides_with_fare_in_effect(layers.rides.where("completed_at is not null"), timeline))


def overlapping_driver_rides(spark: SparkSession, folder: str) -> DataFrame:
    return rides.overlapping_driver_rides(_layers(spark, folder).rides)


def kpi_settlement_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.kpi_settlement_by_load_day(read_table(spark, folder, "events_valid"))
