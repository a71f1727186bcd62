-- The views over what `stored` holds after the load with the number $1.
WITH processed_posts AS (FROM stored WHERE load_number <= $1)
SELECT $1 AS load_number, * FROM {{publish_analytics_views}}
