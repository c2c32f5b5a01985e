-- Every text that is a readable ISO time, with its epoch millisecond.
SELECT text, (us - (us % 1000 + 1000) % 1000) // 1000 AS ms
FROM (
    SELECT text, epoch_us(try_cast(text AS TIMESTAMPTZ)) AS us
    FROM (SELECT value_text AS text FROM data_points UNION SELECT unnest([from_iso, to_iso]) FROM client_requests)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
)
WHERE us IS NOT NULL
