"""Warehouse layers: raw bronze tables, cleaned silver tables and the gold star schema."""
