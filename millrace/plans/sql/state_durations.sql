WITH marked AS (
    SELECT sys, nodeid, sourcetime, stringvalue AS state,
        stringvalue IS DISTINCT FROM lag(stringvalue) OVER series AS begins,
        epoch_us(lead(sourcetime, 1, sourcetime) OVER series) - epoch_us(sourcetime) AS held_us
    FROM history_rows WHERE numericvalue IS NULL AND stringvalue != 'NaN'
    WINDOW series AS (PARTITION BY sys, nodeid ORDER BY sourcetime)
), spells AS (
    SELECT sys, nodeid, state, spell, sum(held_us)::BIGINT AS length_us
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY sys, nodeid ORDER BY sourcetime) AS spell FROM marked)
    GROUP BY ALL
)
SELECT sys, nodeid, state, count(*) AS spells, sum(length_us)::BIGINT AS total_us, max(length_us) AS longest_us
FROM spells GROUP BY ALL
