"""Readers and writers for deliveries, staging, stored tables, logs and run records."""
