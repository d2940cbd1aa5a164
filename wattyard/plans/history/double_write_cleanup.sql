-- An object's content is the sorted list of its nodes, with numbers read by value.
WITH contents AS (
    SELECT seq, list_sort(list([entries.key, node.fullkey,
               if(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (try_cast(node.atom AS DOUBLE) + 0)::VARCHAR,
                  node.type || coalesce(node.atom::VARCHAR, ''))])) AS content
    FROM entries, json_tree(entries.value) AS node
    WHERE origin = 'history' AND entries.key NOT IN ('sw_calculated_energy', 'energy_difference')
    GROUP BY seq
)
SELECT seq, station_id, created_at, topic, lag(seq) OVER w AS twin_seq
FROM history LEFT JOIN contents USING (seq)
WINDOW w AS (PARTITION BY station_id, topic, content, if(object IS NULL, payload, NULL) ORDER BY us, seq)
QUALIFY us - lag(us) OVER w <= 2000000
