-- uses: daily_sales, relative_periods
SELECT *, (year_to_date - prior_year_to_date) / nullif(abs(prior_year_to_date), 0) AS growth
FROM (
    SELECT category, salesperson, sum(if(is_month, net_sales, 0)) AS this_month,
        sum(if(prior_month, net_sales, 0)) AS prior_month,
        sum(if(prior_year_month, net_sales, 0)) AS prior_year_month,
        sum(if(year_to_date, net_sales, 0)) AS year_to_date,
        sum(if(prior_year_to_date, net_sales, 0)) AS prior_year_to_date,
        sum(if(rolling_weeks, net_sales, 0)) AS rolling_weeks
    FROM daily_sales LEFT JOIN relative_periods ON day = sale_date GROUP BY category, salesperson
)
