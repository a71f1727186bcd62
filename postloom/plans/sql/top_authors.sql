SELECT
    row_number() OVER (ORDER BY total_engagement DESC NULLS LAST, username, user_id)::INTEGER
        AS position,
    *
FROM {{user_performance}}
QUALIFY position <= 100
