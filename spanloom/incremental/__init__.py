"""Materialized results that are updated incrementally with each new load of the logs."""
