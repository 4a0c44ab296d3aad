"""Carpet production planning: products, quantities and timing over the 20-week horizon."""
