SELECT bms_id, count(*) AS days_seen, max(event_date) AS last_day, regr_slope(soh, day) AS soh_per_day,
       regr_intercept(soh, day) AS fitted_soh
FROM (
    SELECT bms_id, event_date, last(soh ORDER BY us, seq) AS soh,
           event_date - max(event_date) OVER (PARTITION BY bms_id) AS day
    FROM readings WHERE valid_pack AND soh IS NOT NULL GROUP BY bms_id, event_date
)
GROUP BY bms_id HAVING count(*) >= 2
