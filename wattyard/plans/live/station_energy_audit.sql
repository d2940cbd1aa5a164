WITH newest AS (SELECT DISTINCT ON (station_id, topic) * FROM history ORDER BY us DESC, seq DESC)
SELECT station_id, p_total_kw, hw_energy_kwh, p_total_kw * (up / 3600) AS sw_energy_kwh,
       printf('%dd %dh %dm %ds', days, rest // 3600, rest % 3600 // 60, rest % 60) AS uptime_text, system_status
FROM (
    SELECT station_id, if(m.seq IS NULL, 0, m.watts) / 1000 AS p_total_kw,
           if(m.seq IS NULL, 0, m.meter_wh) / 1000 AS hw_energy_kwh,
           if(h.seq IS NULL, 'OFFLINE', h.system_status) AS system_status,
           if(h.seq IS NULL, 0, h.uptime) AS up, floor(up / 86400)::BIGINT AS days, up - days * 86400 AS rest
    FROM (SELECT DISTINCT station_id FROM newest)
    LEFT JOIN (FROM newest WHERE kind = 'edu') AS m USING (station_id)
    LEFT JOIN (FROM newest WHERE kind = 'heartbeat') AS h USING (station_id)
)
