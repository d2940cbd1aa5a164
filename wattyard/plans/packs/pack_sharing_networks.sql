WITH RECURSIVE visits AS (SELECT DISTINCT station_id, bms_id FROM readings WHERE valid_pack),
links AS (SELECT DISTINCT a.station_id AS a, b.station_id AS b FROM visits AS a JOIN visits AS b USING (bms_id)),
reach AS (
    SELECT DISTINCT station_id, station_id AS reached FROM readings
    UNION
    SELECT station_id, b FROM reach JOIN links ON reached = a
),
members AS (SELECT station_id, min(reached) AS network_id, count(*) AS network_stations FROM reach GROUP BY station_id)
SELECT * FROM members JOIN (
    SELECT network_id, count(DISTINCT bms_id) AS network_packs
    FROM members LEFT JOIN visits USING (station_id) GROUP BY network_id
) USING (network_id)
