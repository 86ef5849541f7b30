"""Marketplace jobs: raw order tables to clean tables, star schema, views, KPIs and checks."""
