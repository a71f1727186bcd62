SELECT
    raw_key,
    count(is_valid) AS total_tweets,
    count(*) FILTER (is_valid) AS valid_tweets,
    valid_tweets / greatest(total_tweets, 1) AS valid_rate,
    total_tweets > 0 AND valid_tweets * 5 >= total_tweets * 4 AS passed,
    if(passed, valid_tweets, 0) AS stored_rows
FROM raw_files LEFT JOIN {{checked_elements}} USING (raw_key)
GROUP BY raw_key
