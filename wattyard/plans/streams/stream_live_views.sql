WITH newest AS (
    SELECT DISTINCT ON (station_id, kind, dcu_id, slot_id) * FROM packets
    WHERE readable AND (addressed OR kind IN ('edu', 'heartbeat')) ORDER BY us DESC, seq DESC
),
grid AS (
    SELECT station_id, count(rack_layout.topic) FILTER (state_by_current = 'charging') AS charging_slots,
           count(rack_layout.topic) FILTER (state_by_current = 'standby') AS standby_slots
    FROM newest LEFT JOIN rack_layout USING (dcu_id, slot_id) GROUP BY station_id
)
SELECT station_id, p_total_kw, hw_energy_kwh, p_total_kw * (up / 3600) AS sw_energy_kwh,
       printf('%dd %dh %dm %ds', days, rest // 3600, rest % 3600 // 60, rest % 60) AS uptime_text, system_status,
       charging_slots, standby_slots,
       (SELECT count(*) FROM rack_layout) - charging_slots - standby_slots AS empty_slots, phase_rows
FROM (
    SELECT grid.*, if(m.seq IS NULL, 0, m.watts) / 1000 AS p_total_kw,
           if(m.seq IS NULL, 0, m.meter_wh) / 1000 AS hw_energy_kwh, if(m.typ IS NULL, 0, 3)::BIGINT AS phase_rows,
           if(h.seq IS NULL, 'OFFLINE', h.system_status) AS system_status,
           if(h.seq IS NULL, 0, h.uptime) AS up, floor(up / 86400)::BIGINT AS days, up - days * 86400 AS rest
    FROM grid
    LEFT JOIN (FROM newest WHERE kind = 'edu') AS m USING (station_id)
    LEFT JOIN (FROM newest WHERE kind = 'heartbeat') AS h USING (station_id)
)
