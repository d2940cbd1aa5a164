WITH newest AS (SELECT DISTINCT ON (station_id, topic) * FROM history ORDER BY us DESC, seq DESC),
heartbeats AS (
    SELECT station_id, seq, system_status, floor(uptime / 86400)::BIGINT AS days, uptime - days * 86400 AS rest
    FROM newest WHERE kind = 'heartbeat'
)
SELECT station_id, if(m.seq IS NULL, 0, watts) / 1000 AS p_total_kw, if(m.seq IS NULL, 0, meter_wh) AS hw_energy_wh,
       hw_energy_wh / 1000 AS hw_energy_kwh,
       if(typ['sw_calculated_energy'] IS NULL, 0, num['sw_calculated_energy']) AS sw_energy_kwh,
       coalesce(power_source, 'GRID UTILITY ACTIVE') AS power_source,
       if(h.seq IS NULL, 'OFFLINE', h.system_status) AS system_status,
       if(h.seq IS NULL, '0d 0h 0m', printf('%dd %dh %dm', days, rest // 3600, rest % 3600 // 60)) AS uptime_text
FROM (SELECT DISTINCT station_id FROM newest)
LEFT JOIN (FROM newest WHERE kind = 'edu') AS m USING (station_id)
LEFT JOIN heartbeats AS h USING (station_id)
