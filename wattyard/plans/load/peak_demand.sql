WITH demands AS (
    SELECT *, avg(load_kw) OVER (PARTITION BY station_id ORDER BY us RANGE 899999999 PRECEDING) AS demand_kw
    FROM history WHERE kind = 'edu' AND load_kw IS NOT NULL
)
SELECT station_id, event_date, count(*) AS samples, max(load_kw) AS peak_load_kw, max(demand_kw) AS peak_demand_kw,
       first(created_at ORDER BY round(demand_kw, 9) DESC, us) AS peak_at
FROM demands GROUP BY station_id, event_date
