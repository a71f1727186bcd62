SELECT *, list_filter(
    list_transform(string_split(coalesce(hashtags, ''), ','), lambda piece: {{stripped(piece)}}),
    lambda tag: tag <> ''
) AS tags
FROM {{posts_with_engagement}}
