"""Readers and writers: the stored tables, CSV import and export, and
month-partitioned storage."""
