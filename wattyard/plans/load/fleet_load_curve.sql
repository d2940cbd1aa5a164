SELECT minute_start, count(*) AS stations, sum(kw) AS total_kw, max(kw) AS max_station_kw,
       count(*) FILTER (on_generator) AS generator_stations
FROM (
    SELECT date_trunc('minute', created_at) AS minute_start, station_id, avg(load_kw) AS kw,
           last(on_generator ORDER BY us, seq) AS on_generator
    FROM history WHERE kind = 'edu' AND load_kw IS NOT NULL GROUP BY ALL
)
GROUP BY minute_start
