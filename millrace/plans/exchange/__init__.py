"""Data exchange: extract tables from workbooks and export tables as CSV for other planners."""
