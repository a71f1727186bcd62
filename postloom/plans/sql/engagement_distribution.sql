WITH ranged AS (
    SELECT CASE
        WHEN engagement = 0 THEN 0
        WHEN engagement BETWEEN 1 AND 100 THEN 1
        WHEN engagement BETWEEN 101 AND 1000 THEN 2
        WHEN engagement BETWEEN 1001 AND 10000 THEN 3
        WHEN engagement BETWEEN 10001 AND 100000 THEN 4
        ELSE 5
    END AS range_order
    FROM {{posts_with_engagement}}
)
SELECT
    ['No Engagement', '1-100', '101-1K', '1K-10K', '10K-100K', '100K+'][range_order + 1]
        AS engagement_range,
    range_order,
    count(*) AS tweet_count,
    ((count(*) * 20000 // sum(count(*)) OVER () + 1) // 2) / 100 AS percentage
FROM ranged
GROUP BY range_order
