SELECT tweet_id, batch_id, '{' || concat_ws(
    ',',
    '"id":' || to_json(tweet_id),
    '"username":' || to_json(username),
    CASE WHEN lang IS NOT NULL THEN '"lang":' || to_json(lang) END,
    '"likes":' || like_count,
    '"total_engagement":' || engagement
) || '}' AS document
FROM {{posts_with_engagement}}
