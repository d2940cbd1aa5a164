SELECT station_id, event_date, sum(guarded) / 3.6e12 AS sw_kwh, count(*) FILTER (compared) AS compared_intervals,
       sum(if(compared, guarded, 0)) / 3.6e12 AS compared_sw_kwh,
       sum(if(compared, register_wh - earlier_wh, 0)) / 1000 AS compared_hw_kwh,
       compared_sw_kwh - compared_hw_kwh AS difference_kwh
FROM (SELECT *, gap < 5000000 AND register_wh IS NOT NULL AND earlier_wh IS NOT NULL AS compared FROM intervals)
GROUP BY station_id, event_date
