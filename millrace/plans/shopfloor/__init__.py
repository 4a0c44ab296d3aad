"""Cutting, roll genealogy and roll activity reports built from the shop-floor scan log."""
