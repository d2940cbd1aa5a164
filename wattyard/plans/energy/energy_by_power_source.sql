SELECT station_id, event_date, earlier_source AS power_source, sum(gap) / 1e6 AS metered_s,
       sum(guarded) / 3.6e12 AS energy_kwh,
       metered_s / sum(metered_s) OVER (PARTITION BY station_id, event_date) AS time_share
FROM intervals WHERE gap > 0 AND gap < 5000000
GROUP BY station_id, event_date, earlier_source
