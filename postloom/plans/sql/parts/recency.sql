-- The rank of a row among the sightings of its post, 1 being the latest.
row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY batch_datetime DESC, batch_id DESC,
        like_count DESC NULLS LAST, retweet_count DESC NULLS LAST,
        reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
        username DESC, user_id DESC, text DESC,
        hashtags DESC NULLS LAST, lang DESC NULLS LAST, created_at DESC
)
