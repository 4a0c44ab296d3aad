"""Readers for the mill's tables and files, and writers that are safe to rerun."""
