"""Actual versus standard waste in the yarn plant and in tufting."""
