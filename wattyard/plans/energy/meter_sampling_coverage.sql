SELECT station_id, event_date, count(*) AS messages, count(*) FILTER (gap = 0) AS tied_gaps,
       count(*) FILTER (gap > 0 AND gap < 5000000) AS integrated_gaps, count(*) FILTER (gap >= 5000000) AS skipped_gaps,
       sum(if(gap < 5000000, gap, 0)) / 1e6 AS integrated_s, max(gap) / 1e6 AS longest_gap_s,
       count(*) FILTER (us < newest_us) AS late_messages
FROM (SELECT *, max(us) OVER (PARTITION BY station_id ORDER BY seq) AS newest_us FROM intervals)
GROUP BY station_id, event_date
