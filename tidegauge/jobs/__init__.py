"""Scheduled batch jobs that write tables and reports."""
