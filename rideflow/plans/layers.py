"""Building the Silver frames from Bronze once per job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.operators import gold, silver


@dataclass
class Layers:
    """Lazily derived Silver and Gold frames over one Bronze DataFrame."""

    bronze: DataFrame
    updated_at: Column | None = None

    @cached_property
    def latest(self) -> DataFrame:
        return silver.dedup_latest_event(self.bronze)

    @cached_property
    def events(self) -> DataFrame:
        return silver.extract_payload(self.latest)

    @cached_property
    def vehicles(self) -> DataFrame:
        return silver.silver_vehicles(self.events, self.updated_at)

    @cached_property
    def services(self) -> DataFrame:
        return silver.silver_services(self.events, self.updated_at)

    @cached_property
    def drivers(self) -> DataFrame:
        return silver.silver_drivers(self.events, self.updated_at)

    @cached_property
    def riders(self) -> DataFrame:
        return silver.silver_riders(self.events, self.updated_at)

    @cached_property
    def ride_events(self) -> DataFrame:
        return silver.silver_ride_events(self.events, self.updated_at)

    @cached_property
    def payments(self) -> DataFrame:
        return silver.silver_payments(self.events, self.updated_at)

    @cached_property
    def fare_changes(self) -> DataFrame:
        return silver.silver_fare_changes(self.events, self.updated_at)

    @cached_property
    def rides(self) -> DataFrame:
        return silver.silver_rides(self.ride_events, self.updated_at)

    @cached_property
    def daily_ride_kpis(self) -> DataFrame:
        return gold.daily_ride_kpis(self.rides, self.updated_at)

    @cached_property
    def driver_performance_daily(self) -> DataFrame:
        return gold.driver_performance_daily(self.rides, self.updated_at)

    @cached_property
    def service_revenue_daily(self) -> DataFrame:
        return gold.service_revenue_daily(self.rides, self.updated_at)

    @cached_property
    def payment_method_daily(self) -> DataFrame:
        return gold.payment_method_daily(self.payments, self.updated_at)


# Silver tables: name, frame attribute and partition column.
SILVER_TABLES = (
    ("vehicles", None),
    ("services", None),
    ("drivers", None),
    ("riders", None),
    ("ride_events", "event_date"),
    ("rides", None),
    ("payments", "event_date"),
    ("fare_changes", "event_date"),
)

# Gold marts, all partitioned by business date.
GOLD_TABLES = ("daily_ride_kpis", "driver_performance_daily", "service_revenue_daily", "payment_method_daily")


def run_stamp() -> Column:
    return F.current_timestamp()
