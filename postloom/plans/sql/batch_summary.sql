WITH posts AS (
    SELECT
        batch_id, batch_datetime, tags, coalesce(lang, 'unknown') AS language,
        coalesce(like_count, 0) AS likes, coalesce(retweet_count, 0) AS retweets,
        coalesce(reply_count, 0) AS replies, coalesce(quote_count, 0) AS quotes
    FROM {{posts_with_tags}}
),
figures AS (
    SELECT
        batch_id,
        coalesce(
            substr(min(batch_datetime), 1, 10),
            strftime(make_timestamp(epoch_us(min(started_at))), '%Y-%m-%d')
        ) AS batch_date,
        count(likes) AS total_tweets,
        coalesce(sum(likes + retweets + replies + quotes), 0)::BIGINT AS total_engagement,
        coalesce({{rounded_mean(likes, 2)}}, 0) AS avg_likes,
        coalesce({{rounded_mean(retweets, 2)}}, 0) AS avg_retweets,
        coalesce({{rounded_mean(replies, 2)}}, 0) AS avg_replies,
        coalesce({{rounded_mean(quotes, 2)}}, 0) AS avg_quotes,
        coalesce(max(likes), 0) AS max_likes,
        coalesce(max(retweets), 0) AS max_retweets,
        coalesce(histogram(language), MAP {})::MAP(VARCHAR, BIGINT) AS language_distribution
    FROM posts FULL JOIN landing_batches USING (batch_id)
    GROUP BY batch_id
),
tag_counts AS (
    SELECT batch_id, tag, count(*) AS n
    FROM (SELECT batch_id, unnest(tags) AS tag FROM posts)
    GROUP BY ALL
),
top_tags AS (
    SELECT batch_id, list({tag: tag, count: n} ORDER BY n DESC, tag)[:10] AS listed
    FROM tag_counts GROUP BY batch_id
)
SELECT figures.*, coalesce(listed, []) AS top_hashtags
FROM figures LEFT JOIN top_tags USING (batch_id)
