SELECT seq, system_name, address, flat_value AS raw_text,
    CASE WHEN converted THEN 32767 - x ELSE x END AS engineering_value, converted
FROM (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS x,
        coalesce(address LIKE '%:UINT' AND x > 32767, false) AS converted
    FROM flat_polls LEFT JOIN text_numbers ON text = flat_value
)
