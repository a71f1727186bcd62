SELECT tweet_date, lang, count(*) AS tweet_count, {{total(engagement)}} AS total_engagement
FROM {{posts_with_engagement}}
GROUP BY ALL
