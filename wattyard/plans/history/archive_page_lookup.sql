WITH asked AS (
    SELECT DISTINCT station_id, target_date, coalesce(nullif(bms_id, 'Unknown'), '') AS requested_pack
    FROM trace_requests
),
counted AS (
    SELECT station_id, target_date, requested_pack, coalesce(m.n, 0) AS meter_messages, coalesce(r.n, 0) AS readings,
           coalesce(r.packs, 0) AS packs, if(requested_pack = '', first_pack, requested_pack) AS bms_id
    FROM asked
    LEFT JOIN (
        SELECT station_id, event_date AS target_date, count(*) AS n FROM history WHERE kind = 'edu' GROUP BY ALL
    ) AS m USING (station_id, target_date)
    LEFT JOIN (
        SELECT station_id, event_date AS target_date, count(*) AS n,
               count(DISTINCT bms_id) FILTER (valid_pack) AS packs,
               first(bms_id ORDER BY us, seq) FILTER (valid_pack) AS first_pack
        FROM readings GROUP BY ALL
    ) AS r USING (station_id, target_date)
)
SELECT station_id, target_date, requested_pack, meter_messages, counted.readings, packs,
       CASE WHEN meter_messages + counted.readings = 0 THEN 'no_records' WHEN counted.readings = 0 THEN 'no_readings'
            WHEN packs = 0 THEN 'no_packs' WHEN shown_pack IS NULL THEN 'pack_not_found' ELSE 'shown' END AS outcome,
       shown_pack, timeline_rows, peak_soc, avg_efficiency, last_soh
FROM counted LEFT JOIN (
    SELECT station_id, event_date AS target_date, bms_id, bms_id AS shown_pack, count(*) AS timeline_rows,
           max(soc) AS peak_soc, avg(instantaneous_slot_efficiency) AS avg_efficiency,
           last(soh ORDER BY us, seq) AS last_soh
    FROM readings GROUP BY station_id, event_date, bms_id
) USING (station_id, target_date, bms_id)
