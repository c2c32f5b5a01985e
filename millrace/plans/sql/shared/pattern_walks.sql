-- The walks to Variables whose names fit an OPC Path topic name.
SELECT p.topic_name, w.system_name, w.node_id, w.ids, array_to_string([p.levels[1]] || w.names, '/') AS address
FROM (
    SELECT *, [replace(level, chr(1), '/') FOR level IN string_split(replace(topic_path, '\/', chr(1)), '/')] AS levels,
        coalesce(list_position(levels[2:], '#'), len(levels) - 1) AS repeating
    FROM parsed_names WHERE system_type = 'Opc' AND topic_type = 'Path'
) p
JOIN node_walks w ON w.system_name = p.system_name AND w.origin = CASE p.levels[1]
    WHEN 'Root' THEN 'i=84' WHEN 'Objects' THEN 'i=85' WHEN 'Types' THEN 'i=86' WHEN 'Views' THEN 'i=87'
        ELSE p.levels[1] END
WHERE len(p.levels) > 1 AND len(w.names) > 0 AND w.node_class = 'Variable'
    AND list_bool_and([p.levels[least(i, p.repeating) + 1] IN ('+', '#', name) FOR name, i IN w.names])
