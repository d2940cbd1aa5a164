WITH arrivals AS (
    SELECT seq, station_id, epoch_us(created_at) AS us,
           max(epoch_us(created_at)) OVER (PARTITION BY station_id ORDER BY seq) - epoch_us(created_at) AS lag_us
    FROM broker_messages
)
SELECT station_id, make_timestamp(us)::DATE AS event_date, count(*) AS rows_read,
       count(*) - count(origin) AS unsubscribed, count(reason) AS quarantined, count(origin) - count(reason) AS written,
       count(*) FILTER (lag_us > 0) AS late_rows, max(lag_us) / 1e6 AS max_lag_s
FROM arrivals LEFT JOIN (SELECT seq, origin, reason FROM packets) USING (seq)
GROUP BY ALL
