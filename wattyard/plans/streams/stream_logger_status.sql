WITH steps AS (
    SELECT station_id, us - lag(us) OVER w AS gap, if(gap > 0 AND gap < 5000000, lag(watts) OVER w * gap, 0) AS step
    FROM accepted WHERE kind = 'edu'
    WINDOW w AS (PARTITION BY station_id ORDER BY seq)
)
SELECT station_id, packets, "stored",
       round_even((max(last_us) OVER () - last_us) / 1e6 * 10, 0) / 10 AS last_packet_age_s,
       coalesce(kwh, 0) AS software_energy_kwh,
       printf('%d hr %02d min', floor(up / 3600)::BIGINT, (up % 3600 + 3600) % 3600 // 60) AS runtime
FROM (
    SELECT station_id, count(*) AS packets, count(*) - count(reason) AS "stored", max(us) AS last_us,
           coalesce(arg_max(uptime, seq) FILTER (kind = 'heartbeat' AND reason IS NULL), 0) AS up
    FROM packets GROUP BY station_id
)
LEFT JOIN (SELECT station_id, sum(step) / 3.6e12 AS kwh FROM steps GROUP BY station_id) USING (station_id)
