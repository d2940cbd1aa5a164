WITH marked AS (
    SELECT *, coalesce(bms_id = lag(bms_id) OVER w AND us - lag(us) OVER w <= 600000000, false) AS continues
    FROM distinct_readings WHERE addressed
    WINDOW w AS (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
),
stays AS (
    SELECT first(seq ORDER BY us, seq) AS name, station_id, dcu_id, slot_id, bms_id,
           min(created_at) AS started_at, max(created_at) AS ended_at
    FROM (
        SELECT *, count(*) FILTER (NOT continues)
                  OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq) AS run
        FROM marked
    )
    WHERE valid_pack GROUP BY station_id, dcu_id, slot_id, bms_id, run
)
SELECT a.name AS seq_a, b.name AS seq_b, a.bms_id, a.station_id AS station_a, a.dcu_id AS dcu_a, a.slot_id AS slot_a,
       b.station_id AS station_b, b.dcu_id AS dcu_b, b.slot_id AS slot_b,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
FROM stays AS a JOIN stays AS b ON a.bms_id = b.bms_id AND a.name < b.name
WHERE overlap_start <= overlap_end AND (station_a, dcu_a, slot_a) != (station_b, dcu_b, slot_b)
