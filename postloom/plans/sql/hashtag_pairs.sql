WITH firsts AS (SELECT tweet_id, tags, unnest(tags) AS tag_a FROM {{posts_with_tags}})
SELECT tag_a, tag_b, count(DISTINCT tweet_id) AS tweet_count
FROM (SELECT tweet_id, tag_a, unnest(tags) AS tag_b FROM firsts)
WHERE tag_a < tag_b
GROUP BY ALL
