-- The fields of the post in `doc`, each null unless it has its type.
{
    id: {{json_string('$.id')}},
    text: {{json_string('$.text')}},
    created_at: {{json_string('$.created_at')}},
    author_id: {{json_string('$.author_id')}},
    username: {{json_string('$.username')}},
    lang: {{json_string('$.lang')}},
    like_count: {{json_lax_integer('$.public_metrics.like_count')}},
    retweet_count: {{json_lax_integer('$.public_metrics.retweet_count')}},
    reply_count: {{json_lax_integer('$.public_metrics.reply_count')}},
    quote_count: {{json_lax_integer('$.public_metrics.quote_count')}},
    hashtags: json_extract_string(doc, '$.hashtags[*]'),
    tag_types: json_type(doc, '$.hashtags[*]')
}
