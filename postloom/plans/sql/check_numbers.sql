SELECT
    record_id,
    CASE
        WHEN daily_limit IS NULL THEN 'missing'
        WHEN daily_limit <= 0 THEN 'greater_than'
        WHEN daily_limit > 2400 THEN 'less_than_equal'
        WHEN daily_limit % 50 <> 0 THEN 'multiple_of'
        ELSE 'ok'
    END AS limit_status,
    CASE
        WHEN spam_score IS NULL THEN 'missing'
        WHEN NOT isfinite(spam_score) THEN 'finite_number'
        WHEN spam_score < 0 THEN 'greater_than_equal'
        WHEN spam_score >= 1 THEN 'less_than'
        ELSE 'ok'
    END AS score_status,
    CASE
        WHEN ad_budget IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(ad_budget, '-?\d+(\.\d+)?') THEN 'decimal_parsing'
        WHEN length(rtrim(split_part(ad_budget, '.', 2), '0')) > 2 THEN 'decimal_max_places'
        WHEN length(ltrim(split_part(ad_budget, '.', 1), '-0')) > 6 THEN 'decimal_whole_digits'
        ELSE 'ok'
    END AS budget_status,
    CASE WHEN budget_status = 'ok' THEN try_cast(ad_budget AS DECIMAL(8, 2)) END AS budget
FROM account_records
