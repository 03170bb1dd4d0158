"""Warehouse backends that serve the star schema: a JDBC database or Spark catalog tables."""
