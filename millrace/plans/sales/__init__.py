"""Sales pipelines: the fiscal calendar, orders, revenue, budgets and rebate accruals."""
