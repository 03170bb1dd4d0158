"""Batch jobs that build and maintain the bronze, gold and warehouse layers."""
