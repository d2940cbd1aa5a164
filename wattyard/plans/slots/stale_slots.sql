WITH marked AS (
    SELECT *, max(us) OVER (PARTITION BY station_id) AS station_us,
           first({'station': station_id, 'dcu': dcu_id, 'slot': slot_id})
               OVER (PARTITION BY addressed, bms_id ORDER BY us DESC, seq DESC) AS last_place
    FROM history
)
SELECT DISTINCT ON (station_id, dcu_id, slot_id) station_id, dcu_id, slot_id, created_at AS last_at, bms_id,
       (station_us - us) / 1e6 AS age_s, age_s > 300 AS quiet,
       valid_pack AND last_place != {'station': station_id, 'dcu': dcu_id, 'slot': slot_id} AS pack_moved,
       if(pack_moved, last_place.station, NULL) AS moved_to_station
FROM marked WHERE addressed ORDER BY us DESC, seq DESC
