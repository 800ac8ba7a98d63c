"""agrolens: star-schema analytics for a soil-sensor farm business, built on Spark DataFrames.

The package cleans raw business exports (web traffic, device orders, customers, telemetry), derives a
calendar, segments and sensor alerts, and computes KPIs, growth, ranks, cohorts and before/after
comparisons with a significance test. Every public function takes and returns DataFrames (or writes
them), so the work is planned by Catalyst and runs wherever the Spark session runs.
"""

__all__ = ["constants", "schemas"]
