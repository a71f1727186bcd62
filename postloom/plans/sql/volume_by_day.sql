SELECT tweet_date, count(*) AS tweet_count, sum(like_count)::BIGINT AS daily_likes
FROM {{posts_with_engagement}}
GROUP BY ALL
