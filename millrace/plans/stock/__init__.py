"""Inventory reports for undyed ("greige") and discontinued stock."""
