SELECT DISTINCT station_id, event_date, bms_id FROM history WHERE topic LIKE 'SMN/DCU/%/SLOT/%' AND bms_id IS NOT NULL
