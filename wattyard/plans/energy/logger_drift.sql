SELECT station_id, event_date, sum(if(step > 0 AND step < 5000000, arrived_watts * step, 0)) / 3.6e12 AS logged_kwh,
       sum(guarded) / 3.6e12 AS rebuilt_kwh, logged_kwh - rebuilt_kwh AS drift_kwh
FROM (
    SELECT *, us - lag(us) OVER w AS step, lag(watts) OVER w AS arrived_watts FROM intervals
    WINDOW w AS (PARTITION BY station_id ORDER BY seq)
)
GROUP BY station_id, event_date
