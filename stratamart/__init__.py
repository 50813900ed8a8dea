"""Stratamart: turns CRM and ERP extracts into a bronze, silver and gold warehouse on Spark."""
