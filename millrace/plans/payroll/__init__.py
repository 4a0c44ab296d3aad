"""Payroll and benefits: overtime premiums, the yearly pay data report, and benefit audits."""
