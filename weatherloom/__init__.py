"""weatherloom: a Spark weather mart that compares tourist destinations.

It turns weather API responses into landed daily, hourly and current tables,
folds each batch into deduplicated histories, publishes a star schema with
stable city ids and exact per-city medians, and profiles the histories.
"""
