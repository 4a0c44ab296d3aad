-- uses: roll_shrinkage_report
SELECT style, process, count(*) FILTER (complete) AS measurements,
    coalesce(sum(before_sy), 0) AS before_sy, coalesce(sum(after_sy), 0) AS after_sy,
    median(area_shrink) AS usual_shrink
FROM roll_shrinkage_report GROUP BY style, process
