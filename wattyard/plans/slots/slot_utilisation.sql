WITH spans AS (
    SELECT *, lead(us) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq) AS end_us,
           CASE WHEN NOT valid_pack THEN 'vacant' WHEN bms_i > 0.5 THEN 'charging' ELSE 'idle' END AS state
    FROM distinct_readings WHERE addressed QUALIFY end_us - us <= 600000000
),
parts AS (
    SELECT *, least(end_us, epoch_us(day + 1)) - greatest(us, epoch_us(day)) AS micros
    FROM (SELECT *, unnest([event_date, event_date + 1]) AS day FROM spans)
)
SELECT station_id, dcu_id, slot_id, day AS event_date, sum(if(state = 'charging', micros, 0)) / 1e6 AS charging_s,
       sum(if(state = 'idle', micros, 0)) / 1e6 AS idle_s, sum(if(state = 'vacant', micros, 0)) / 1e6 AS vacant_s,
       charging_s / (charging_s + idle_s + vacant_s) AS utilisation
FROM parts WHERE micros > 0 GROUP BY station_id, dcu_id, slot_id, day
