WITH by_kind AS (
    SELECT *, if(kind = 'edu', num, NULL) AS meter, if(kind = 'slot', num, NULL) AS slot,
           CASE kind
               WHEN 'edu' THEN ['p_total', 'active_load', 'energy', 'hw_energy', 'hw', 'sw_calculated_energy',
                                'sw_energy', 'sw', 'v1', 'v2', 'v3', 'i1', 'i2', 'i3']
               WHEN 'heartbeat' THEN ['uptime', 'system']
               WHEN 'slot' THEN ['bms_id', 'status', 'soc', 'soh', 'bms_v', 'bms_i', 'bms_temp',
                                 'instantaneous_slot_efficiency']
               ELSE [] END AS named
    FROM history
)
SELECT seq, station_id, created_at, event_date, topic,
       meter['p_total'] AS p_total, meter['active_load'] AS active_load, meter['energy'] AS energy,
       meter['hw_energy'] AS hw_energy, meter['hw'] AS hw, meter['sw_calculated_energy'] AS sw_calculated_energy,
       meter['sw_energy'] AS sw_energy, meter['sw'] AS sw, meter['v1'] AS v1, meter['v2'] AS v2, meter['v3'] AS v3,
       meter['i1'] AS i1, meter['i2'] AS i2, meter['i3'] AS i3,
       if(kind = 'heartbeat' AND typ['uptime'] IS NOT NULL, by_kind.uptime, NULL) AS uptime,
       if(kind = 'heartbeat', txt['system'], NULL) AS system,
       if(kind = 'slot', txt['bms_id'], NULL) AS bms_id, if(kind = 'slot', txt['status'], NULL) AS status,
       slot['soc'] AS soc, slot['soh'] AS soh, slot['bms_v'] AS bms_v, slot['bms_i'] AS bms_i,
       slot['bms_temp'] AS bms_temp, slot['instantaneous_slot_efficiency'] AS instantaneous_slot_efficiency,
       list_sort(list_filter(named, lambda k: typ[k] IS NOT NULL AND CASE
           WHEN k = 'uptime' THEN by_kind.uptime IS NULL
           WHEN k IN ('bms_id', 'status', 'system') THEN txt[k] IS NULL
           ELSE num[k] IS NULL END)) AS unusable_keys
FROM by_kind
