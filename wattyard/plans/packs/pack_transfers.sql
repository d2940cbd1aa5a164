SELECT from_station, station_id AS to_station, count(*) AS moves, count(DISTINCT bms_id) AS packs,
       median(away) / 1e6 AS median_away_s
FROM (
    SELECT *, lag(station_id) OVER w AS from_station, us - lag(us) OVER w AS away
    FROM distinct_readings WHERE valid_pack
    WINDOW w AS (PARTITION BY bms_id ORDER BY us, seq)
)
WHERE from_station != station_id GROUP BY ALL
