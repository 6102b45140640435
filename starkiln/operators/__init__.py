"""Relational building blocks: DataFrame -> DataFrame functions over staging
and warehouse tables (keys, dimensions, facts, checks, reports, statistics)."""
