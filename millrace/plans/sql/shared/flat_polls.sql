-- Controller polls with the one value that stands for their answer.
SELECT *, CASE WHEN len(struct_value) > 0 THEN struct_value[1].value_text
    WHEN len(list_value) > 0 THEN list_value[1] ELSE scalar_value END AS flat_value
FROM plc_polls
