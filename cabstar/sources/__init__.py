"""Readers and writers: landing files, month-partitioned tables, zone files and warehouses."""
