SELECT station_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS samples,
       avg(load_kw) AS mean_kw, min(load_kw) AS min_kw, max(load_kw) AS max_kw
FROM (
    SELECT *, date_trunc('minute', created_at) - to_minutes(unnest(range(5))) AS window_start
    FROM accepted WHERE kind = 'edu' AND load_kw IS NOT NULL
)
GROUP BY station_id, window_start
