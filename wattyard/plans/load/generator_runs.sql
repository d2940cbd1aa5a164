WITH marked AS (
    SELECT *, coalesce(lag(on_generator) OVER w AND us - lag(us) OVER w <= 30000000, false) AS continues,
           lead(us) OVER w - us AS until_next
    FROM history WHERE kind = 'edu'
    WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
)
SELECT first(seq ORDER BY us, seq) AS start_seq, station_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS messages, avg(load_kw) AS mean_kw, max(load_kw) AS peak_kw,
       if(last(until_next ORDER BY us, seq) <= 30000000, 'grid', 'silence') AS ended_by
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station_id ORDER BY us, seq) AS run FROM marked)
WHERE on_generator GROUP BY station_id, run
