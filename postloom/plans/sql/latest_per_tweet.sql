SELECT *, count(*) OVER (PARTITION BY tweet_id) AS sightings
FROM processed_posts
QUALIFY {{recency}} = 1
