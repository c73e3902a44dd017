"""Runs: the cleaning, enrichment, KPI and export stages, their checks, and one
function per report taking ``(spark, data_dir)``."""
