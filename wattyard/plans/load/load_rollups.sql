SELECT station_id, grain, date_trunc(grain, created_at) AS period_start, count(*) AS samples, min(load_kw) AS min_kw,
       max(load_kw) AS max_kw, avg(load_kw) AS mean_kw, first(load_kw ORDER BY us, seq) AS first_kw,
       last(load_kw ORDER BY us, seq) AS last_kw
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM history WHERE kind = 'edu' AND load_kw IS NOT NULL)
GROUP BY ALL
