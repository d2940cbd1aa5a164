WITH day_ends AS (
    SELECT DISTINCT ON (station_id, dcu_id, slot_id, event_date) * FROM history WHERE addressed
    ORDER BY us DESC, seq DESC
),
calendar AS (
    SELECT station_id, dcu_id, slot_id,
           unnest(generate_series(min(event_date), (SELECT max(event_date) FROM history), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM day_ends GROUP BY station_id, dcu_id, slot_id
)
SELECT station_id, dcu_id, slot_id, calendar.event_date AS snapshot_date, seq, created_at AS reported_at, bms_id,
       num['soc'] AS soc, state_by_status AS state
FROM calendar ASOF JOIN day_ends USING (station_id, dcu_id, slot_id, event_date)
