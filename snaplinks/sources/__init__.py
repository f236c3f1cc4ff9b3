"""Readers for the stored tables and writers for the job outputs."""
