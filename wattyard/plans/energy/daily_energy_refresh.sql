SELECT station_id, event_date, count(*) AS meter_messages, sum(guarded) / 3.6e12 AS day_kwh,
       sum(day_kwh) OVER (PARTITION BY station_id ORDER BY event_date) AS total_kwh
FROM intervals GROUP BY station_id, event_date
