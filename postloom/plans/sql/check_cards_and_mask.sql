WITH cards AS (
    SELECT *, CASE
        WHEN card LIKE '4%' THEN 'Visa'
        WHEN card[:2] BETWEEN '51' AND '55' THEN 'Mastercard'
        WHEN card[:2] IN ('34', '37') THEN 'American Express'
        ELSE 'other'
    END AS issuer, list_sum(list_transform(
        [try_cast(digit AS INTEGER) FOR digit IN string_split(reverse(card), '')],
        lambda digit, i: if(i % 2 = 1, digit, digit * 2 % 10 + digit // 5)
    )) AS checksum
    FROM (SELECT *, {{stripped(card_number)}} AS card FROM account_records)
)
SELECT
    record_id,
    CASE
        WHEN card IS NULL THEN 'missing'
        WHEN length(card) NOT BETWEEN 12 AND 19 THEN 'length'
        WHEN NOT regexp_full_match(card, '\d+') THEN 'digits'
        WHEN checksum % 10 <> 0 THEN 'luhn'
        WHEN issuer = 'Visa' AND length(card) NOT IN (13, 16, 19)
            OR issuer = 'Mastercard' AND length(card) <> 16
            OR issuer = 'American Express' AND length(card) <> 15 THEN 'brand'
        ELSE 'ok'
    END AS card_status,
    if(card_status = 'ok', issuer, NULL) AS brand,
    if(card_status = 'ok', card[:6] || repeat('*', length(card) - 10) || card[-4:], NULL)
        AS masked_card,
    repeat('*', 10 * sign(length(api_token))) AS masked_token
FROM cards
