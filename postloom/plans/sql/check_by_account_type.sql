WITH lacking AS (
    SELECT record_id, account_type, concat_ws(
        ',',
        if(account_type = 'bot' AND coalesce(api_token, '') = '', 'api_token', NULL),
        if(account_type = 'business' AND coalesce(card_number, '') = '', 'card_number', NULL),
        if(account_type = 'bot' AND daily_limit IS NULL, 'daily_limit', NULL),
        if(account_type = 'person' AND coalesce(display_name, '') = '', 'display_name', NULL),
        if(account_type IN ('person', 'business') AND coalesce(email, '') = '', 'email', NULL),
        if(account_type = 'business' AND coalesce(website, '') = '', 'website', NULL)
    ) AS missing_fields
    FROM account_records
)
SELECT record_id, CASE
    WHEN account_type IS NULL THEN 'union_tag_not_found'
    WHEN account_type NOT IN ('person', 'business', 'bot') THEN 'union_tag_invalid'
    WHEN missing_fields <> '' THEN 'missing'
    ELSE 'ok'
END AS status, missing_fields
FROM lacking
