-- Every entry of the waste list that has a real time.
-- uses: machine_master
WITH pages AS (
    SELECT path, modified, try(json_extract(decode(content), '$.value[*]')) AS entries
    FROM inbox_files WHERE NOT hidden AND path LIKE 'waste/%' AND lower(path) LIKE '%.json'
), fields AS (
    SELECT path, modified, entry_no, entry->>'Title' AS shift, entry->>'field_2' AS lbs,
        entry->>'field_3' AS machine, entry->>'field_4' AS lot, entry->>'field_5' AS packages,
        entry->>'field_6' AS reason_category, entry->>'field_7' AS reason_code,
        entry->>'field_8' AS user_code, entry->>'field_9' AS written,
        entry->>'SubReason' AS sub_reason, entry
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM pages)
), trimmed AS (
    SELECT path, modified, entry_no, entry, trim(coalesce(
        COLUMNS(* EXCLUDE (path, modified, entry_no, entry)), ''), E' \t\r\n' || chr(160))
    FROM fields
)
SELECT path, entry_no::INT AS entry_no, try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS entered_at,
    shift, machine, coalesce(machine_type, '') AS machine_type, lot,
    if(json_type(entry, 'field_2') <> 'VARCHAR'
        OR regexp_full_match(replace(lbs, ',', ''), '[+-]?[0-9]{1,15}(\.[0-9]+)?'),
        try_cast(replace(lbs, ',', '') AS DECIMAL(19, 4)), NULL) AS lbs,
    if(json_type(entry, 'field_5') <> 'VARCHAR'
        OR regexp_full_match(replace(packages, ',', ''), '[+-]?[0-9]{1,15}(\.[0-9]+)?'),
        try_cast(replace(packages, ',', '') AS DECIMAL(19, 4)), NULL) AS packages,
    reason_category, reason_code, sub_reason, user_code,
    if(reason_category = '', 'Undefined',
        reason_category || '.' || reason_code || '.' || coalesce(m.machine_type, '')) AS category,
    modified
FROM trimmed LEFT JOIN machine_master AS m USING (machine)
WHERE entered_at IS NOT NULL AND regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
