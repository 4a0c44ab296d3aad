-- Walks down from the roots; a roll that is never reached is looped.
-- uses: scan_events
WITH RECURSIVE links AS (
    SELECT roll, arg_min(parent_roll, event_id) AS parent_roll FROM scan_events
    WHERE code = 'CUT' AND '' NOT IN (roll, parent_roll) AND roll <> parent_roll GROUP BY roll
), rooted(roll, root_roll, depth) AS (
    SELECT roll, parent_roll, 1 FROM links WHERE parent_roll NOT IN (SELECT roll FROM links)
    UNION ALL
    SELECT l.roll, root_roll, depth + 1 FROM rooted AS r JOIN links AS l ON l.parent_roll = r.roll
)
SELECT roll, parent_roll, root_roll, depth,
    nullif(count(root_roll) OVER (PARTITION BY root_roll), 0) AS family_size,
    root_roll IS NULL AS looped
FROM links LEFT JOIN rooted USING (roll)
