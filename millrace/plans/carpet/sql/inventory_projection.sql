-- uses: exact_projection
SELECT style, color, size, back, week, forecast_lf::DOUBLE AS forecast_lf, receipts, shipments,
    netted_close::DOUBLE AS netted_close,
    coalesce(lag(phased_close::DOUBLE) OVER (PARTITION BY style, color, size, back ORDER BY week),
        stock::DOUBLE) AS phased_open,
    phased_close::DOUBLE AS phased_close
FROM exact_projection
