SELECT station_id, packets, accepted,
       round_even(((SELECT epoch_us(max(created_at)) FROM broker_messages) - last_us) / 1e6 * 10, 0) / 10
           AS last_packet_age_s,
       coalesce(kwh, 0) AS software_energy_kwh,
       printf('%d hr %02d min', floor(up / 3600)::BIGINT, (up % 3600 + 3600) % 3600 // 60) AS runtime
FROM (
    SELECT station_id, count(*) AS packets, count(*) - count(reason) AS accepted, max(us) AS last_us,
           coalesce(last(uptime ORDER BY us, seq) FILTER (kind = 'heartbeat' AND reason IS NULL), 0) AS up
    FROM packets GROUP BY station_id
)
LEFT JOIN (SELECT station_id, sum(guarded) / 3.6e12 AS kwh FROM intervals GROUP BY station_id) USING (station_id)
