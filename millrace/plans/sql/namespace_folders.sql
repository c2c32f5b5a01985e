SELECT array_to_string(['85'] || chain[:i], '/') AS folder_id,
    arg_min(array_to_string(['85'] || chain[:i - 1], '/'), seq) AS parent_id, arg_min(chain[i], seq) AS folder_name,
    count(DISTINCT chain[-1]) FILTER (i = len(chain) - 1) AS variables
FROM (
    SELECT seq, [system_type, system_name] || CASE WHEN topic_type = 'Path' THEN path ELSE ['Nodes', topic_node] END
        AS chain,
        unnest(range(1, len(chain))) AS i
    FROM served_points
)
WHERE len(chain) >= 3 GROUP BY 1
