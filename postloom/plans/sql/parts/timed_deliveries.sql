SELECT *, made - ((made % 3600000000) + 3600000000) % 3600000000 AS hour_micros
FROM (SELECT *, {{instant_micros(created_at)}} AS made FROM feed_posts)
WHERE made IS NOT NULL
