WITH powers AS (
    SELECT station_id, us, seq, num['bms_v'] * num['bms_i'] / 1000 AS kw,
           lead([us, seq]) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq) AS replaced
    FROM history WHERE addressed
),
samples AS (SELECT seq, station_id, us, created_at, load_kw FROM history WHERE kind = 'edu' AND load_kw IS NOT NULL),
in_force AS (
    SELECT m.seq, count(kw) AS slots, sum(kw) AS kw
    FROM samples AS m JOIN powers AS p ON p.station_id = m.station_id AND p.us BETWEEN m.us - 60000000 AND m.us
    WHERE [p.us, p.seq] < [m.us, m.seq] AND (replaced IS NULL OR replaced > [m.us, m.seq])
    GROUP BY m.seq
)
SELECT seq, station_id, created_at, load_kw, coalesce(slots, 0) AS slots, coalesce(kw, 0) AS slots_kw,
       load_kw - slots_kw AS unaccounted_kw
FROM samples LEFT JOIN in_force USING (seq)
