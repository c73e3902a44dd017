"""Lazy DataFrame -> DataFrame operators: cleaning, enrichment, KPIs, dashboard tables, quality."""
