"""Validation of the JSON settings documents maintained by planners across sites."""
