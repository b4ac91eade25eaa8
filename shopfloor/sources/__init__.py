"""Readers for the stored job tables and the CSV landing zone, and writers."""

from shopfloor.sources.tables import read_job_events, read_job_export_lines, read_job_records

__all__ = ["read_job_events", "read_job_export_lines", "read_job_records"]
