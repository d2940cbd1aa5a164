WITH timely AS (
    SELECT * FROM packets WHERE readable AND addressed
    QUALIFY us = max(us) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY seq)
)
SELECT seq, station_id, dcu_id, slot_id, created_at, if(faulty, 'raised', 'cleared') AS alert, bms_id,
       txt['status'] AS status
FROM timely
QUALIFY faulty != lag(faulty, 1, false) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY seq)
