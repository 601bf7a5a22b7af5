"""Readers of the fleet tables and raw logger exports, and writers of job outputs."""
