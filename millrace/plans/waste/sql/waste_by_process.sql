-- uses: weekly_waste_history
FROM (
    SELECT week_end, value,
        CASE WHEN item = 'Undefined' THEN 'undefined'
            WHEN NOT contains(item, '.') THEN NULL
            WHEN starts_with(item, 'Cabling') OR contains(item, '.Cabling') THEN 'cabling'
            WHEN NOT starts_with(item, 'Heat Set.') THEN 'other'
            WHEN ends_with(item, '.Superba') THEN 'superba'
            WHEN ends_with(item, '.GVA') THEN 'gva'
            ELSE 'heatset' END AS bucket
    FROM weekly_waste_history
)
PIVOT (sum(value) FOR bucket IN (cabling, superba, gva, heatset, other, undefined))
