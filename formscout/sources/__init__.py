"""Readers and writers: tables, run logs, state tables and reports."""
