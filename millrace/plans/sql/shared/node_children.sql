-- Each child of each parent once.
SELECT DISTINCT * EXCLUDE (place, reference_type) FROM node_links
