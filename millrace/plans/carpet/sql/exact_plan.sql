-- The week-by-week rule, followed literally. Each step holds every SKU's projected feet so far.
-- uses: policy_rolls, exact_projection
WITH RECURSIVE skus AS (
    SELECT planning_group, color_group, style, color, size, back, avg_lf, roll_size, step,
        recommended_lf, balances,
        min(if(rolls > 0, least(greatest(
            (position_lf * 100000000)::HUGEINT // (avg_lf * 100000000)::HUGEINT, 1), 20), NULL))
            OVER (PARTITION BY planning_group, color_group)::INT AS first_week
    FROM policy_rolls
    JOIN (
        SELECT style, color, size, back, list(netted_close ORDER BY week) AS balances
        FROM exact_projection GROUP BY ALL
    ) USING (style, color, size, back)
    WHERE policy = 'current'
), steps(sku, w, used, projected, ordered) AS (
    SELECT skus, 0, [coalesce(first_week, 0)], 0::DECIMAL(38, 4), 0::DECIMAL(38, 4) FROM skus
    UNION ALL
    SELECT sku, week, if(runs, list_append(used, arrival), used), projected + feet, feet
    FROM (
        SELECT *, if(runs AND sku.avg_lf > 0 AND sku.roll_size > 0 AND gap > 0,
            ((gap + sku.step - 1) // sku.step)::BIGINT * sku.roll_size, 0) AS feet
        FROM (
            SELECT *, NOT list_contains(used, arrival) AND bool_or(
                    sku.avg_lf <> 0 AND now * sign(sku.avg_lf) < 2 * abs(sku.avg_lf)
                ) OVER (PARTITION BY sku.planning_group, sku.color_group) AS runs,
                ((8 * sku.avg_lf - on_arrival) * 100000000)::HUGEINT AS gap
            FROM (
                SELECT sku, used, projected, w + 1 AS week, least(w + 2, 20) AS arrival,
                    sku.balances[week] + projected
                        + if(sku.first_week <= week, sku.recommended_lf, 0) AS now,
                    sku.balances[arrival] + projected
                        + if(sku.first_week <= arrival, sku.recommended_lf, 0) AS on_arrival
                FROM steps WHERE w < 20
            )
        )
    )
)
SELECT planning_group, color_group, style, color, size, back, first_week AS week,
    'Tufting' AS order_type, recommended_lf AS order_lf
FROM skus WHERE recommended_lf > 0
UNION ALL
SELECT sku.planning_group, sku.color_group, sku.style, sku.color, sku.size, sku.back,
    least(w + 1, 20), 'Projection', ordered
FROM steps WHERE ordered > 0
