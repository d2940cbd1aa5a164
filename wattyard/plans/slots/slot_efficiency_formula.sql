WITH powers AS (
    SELECT seq, station_id, dcu_id, slot_id, us, created_at, bms_id,
           if(num['bms_i'] > 0.5 AND num['bms_v'] > 0, num['bms_v'] * num['bms_i'] / 1000, NULL) AS output_kw,
           num['instantaneous_slot_efficiency'] AS reported_pct,
           lead([us, seq]) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq) AS replaced,
           last_value(if(kind = 'edu' AND load_kw IS NOT NULL, {'us': us, 'kw': load_kw}, NULL) IGNORE NULLS)
               OVER (PARTITION BY station_id ORDER BY us, seq) AS supply
    FROM history QUALIFY addressed AND output_kw IS NOT NULL
),
in_force AS (
    SELECT m.seq, sum(p.output_kw) / any_value(m.supply.kw) * 100 AS of_load
    FROM powers AS m JOIN powers AS p ON p.station_id = m.station_id AND p.us BETWEEN m.us - 60000000 AND m.us
    WHERE [p.us, p.seq] <= [m.us, m.seq] AND (p.replaced IS NULL OR p.replaced > [m.us, m.seq])
    GROUP BY m.seq
)
SELECT *, coalesce(reported_pct, metered_pct) AS instantaneous_slot_efficiency,
       CASE WHEN reported_pct IS NOT NULL THEN 'reported' WHEN metered_pct IS NOT NULL THEN 'metered' END AS basis
FROM (
    SELECT seq, station_id, dcu_id, slot_id, created_at, bms_id, output_kw, reported_pct,
           avg(reported_pct) FILTER (reported_pct BETWEEN 0 AND 100)
               OVER (PARTITION BY floor(output_kw * 4)) AS typical_pct,
           if(us - supply.us <= 60000000 AND of_load BETWEEN 0 AND 100, of_load, NULL) AS metered_pct
    FROM powers JOIN in_force USING (seq)
)
