SELECT first(seq ORDER BY us, seq) AS start_seq, station_id, dcu_id, slot_id, first(bms_id ORDER BY us, seq) AS bms_id,
       min(created_at) AS started_at, max(created_at) AS last_fault_at, last(next_at ORDER BY us, seq) AS cleared_at,
       count(*) AS messages, list_sort(list(DISTINCT txt['status'])) AS statuses
FROM (
    SELECT *, count(*) FILTER (NOT faulty) OVER w AS healthy_so_far, lead(created_at) OVER w AS next_at
    FROM history WHERE addressed
    WINDOW w AS (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
)
WHERE faulty GROUP BY station_id, dcu_id, slot_id, healthy_so_far
