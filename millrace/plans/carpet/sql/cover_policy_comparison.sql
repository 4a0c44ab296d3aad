-- uses: policy_rolls
SELECT policy, planning_group, count(DISTINCT color_group) FILTER (triggered) AS groups_triggered,
    count(*) FILTER (rolls > 0) AS skus_made, sum(rolls)::BIGINT AS rolls,
    sum(recommended_lf)::DOUBLE AS recommended_lf,
    sum(recommended_lf * face_wt) / 12 AS recommended_lbs
FROM policy_rolls GROUP BY policy, planning_group
