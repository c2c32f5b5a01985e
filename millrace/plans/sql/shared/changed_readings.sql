-- The readings that pass their driver's change trigger.
SELECT seq, system_name, node_id, value_text, status_number,
    CASE WHEN row_number() OVER item = 1 THEN 'first'
        WHEN status_number IS DISTINCT FROM lag(status_number) OVER item THEN 'status'
        WHEN change_trigger IS DISTINCT FROM 'Status' AND value_text IS DISTINCT FROM lag(value_text) OVER item
            THEN 'value'
        WHEN coalesce(change_trigger, '') NOT IN ('Status', 'StatusValue')
            AND source_time IS DISTINCT FROM lag(source_time) OVER item THEN 'time' END AS reason
FROM watched_readings
WINDOW item AS (PARTITION BY system_name, node_id ORDER BY seq)
QUALIFY reason IS NOT NULL
