"""Movie-rating jobs: raw tables to clean tables, star schema, profiles and KPIs."""
