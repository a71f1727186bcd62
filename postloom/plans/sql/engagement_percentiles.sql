WITH sorted AS (
    SELECT lang, count(*) AS n, list(engagement ORDER BY engagement) AS ascending
    FROM {{posts_with_engagement}}
    WHERE engagement IS NOT NULL
    GROUP BY lang
)
SELECT
    lang,
    n AS tweet_count,
    ascending[(n * 25 + 99) // 100] AS p25,
    ascending[(n * 50 + 99) // 100] AS p50,
    ascending[(n * 75 + 99) // 100] AS p75,
    ascending[(n * 90 + 99) // 100] AS p90,
    ascending[(n * 99 + 99) // 100] AS p99,
    ascending[n] AS max_engagement
FROM sorted
