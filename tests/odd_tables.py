"""Edge-case input tables: nulls, duplicates, ties, boundary values and deliberately malformed text.

Everything here, including card numbers and tokens, is synthetic test data.
"""

from itertools import zip_longest

from tests.rows import (
    ABSENT,
    batch_id,
    make_batches,
    make_feed_event,
    metrics,
    make_nested_post,
    payload,
    make_post,
    make_raw_file,
    make_records,
    make_stored_object,
    parse_utc,
)

TEXTS = [
    'say "hi", \\ ok',
    "two\nlines\r\n",
    " padded ",
    "",
    "é😀\u2028",
    "\\",
    '"',
    "#x",
    "\r",
]
TIMESTAMPS = [
    "2026-06-20T10:00:00Z",
    "2026-06-21T23:59:59.999+23:59",
    "2026-06-19T00:30:00-23:30",
    "2026-06-22T10:00:00Z",
    "2026-06-21T10:00:00Z",
    "2026-06-21T09:59:59.999Z",
    "2026-06-20T11:00:00-23:00",
    "2026-02-30T00:00:00Z",
    "0000-06-20T00:00:00Z",
    "2026-06-20T24:00:00Z",
    "2026-06-29T10:00:60Z",
    "2026-06-20T10:00:00Z\n",
    "2026-06-30",
    "2026-06-30T00:00:00",
    "2026-07-04T23:00",
    "2026-07-05",
    "06/08/2026 10:00",
    "",
]
TAG_LISTS = [
    "",
    None,
    " ",
    ",",
    "a",
    "a,a",
    "b,a",
    "A,b",
    " a\u00a0,\u3000b,,c d",
    "😀,Ａ,a",
]
ENGAGEMENTS = [0, 1, 100, 101, 1000, 1001, 10_000, 10_001, 100_000, 100_001, -1, None]

POSTS = [
    *[make_post()] * 12,
    *(
        make_post(tweet_id=f"2{n}", text=text, username=text)
        for n, text in enumerate(TEXTS)
    ),
    *(
        make_post(tweet_id=f"3{n}", created_at=timestamp)
        for n, timestamp in enumerate(TIMESTAMPS)
    ),
    *(
        make_post(tweet_id=f"4{n}", hashtags=tags, user_id=" 1")
        for n, tags in enumerate(TAG_LISTS)
    ),
    *(
        make_post(tweet_id=f"5{n}", **metrics(n, 0, 0, 0), lang="fr")
        for n in ENGAGEMENTS
    ),
    *(
        make_post(tweet_id="6", like_count=likes, lang="EN", user_id="2")
        for likes in (-1, 0)
    ),
    *(
        make_post(tweet_id="7", like_count=int(n < 1), lang="", username="Ann")
        for n in range(8)
    ),
    make_post(
        tweet_id="8",
        **metrics(None, None, None, None),
        lang=None,
        username="-",
        hashtags="z",
    ),
    make_post(tweet_id="9", like_count=10**13, lang="de"),
    make_post(
        like_count=30, batch_id=batch_id(2), batch_datetime="2026-06-20 18:00:00"
    ),
    make_post(
        like_count=None, batch_id=batch_id(3), batch_datetime="2026-07-01 00:00:00"
    ),
    make_post(
        like_count=20,
        batch_id=batch_id(4),
        batch_datetime="2026-07-03 06:00:00",
        lang=None,
    ),
    make_post(
        like_count=20, batch_id=batch_id(4), batch_datetime="2026-07-03 06:00:00"
    ),
    make_post(
        tweet_id="10", batch_id=batch_id(5), batch_datetime="2026-06-03 23:59:59"
    ),
    make_post(
        tweet_id="11", batch_id=batch_id(5), batch_datetime="2026-06-04 00:00:00"
    ),
    make_post(
        tweet_id="12", batch_id=batch_id(6), batch_datetime="2026-05-31 00:00:00"
    ),
]

STAGED_POSTS = [
    *(make_post(**{field: None}) for field in make_post()),
    *[make_post(tweet_id="new", batch_id=batch_id(9), batch_datetime="2026-7-4 6:0:0")]
    * 2,
    make_post(
        tweet_id="10", batch_id=batch_id(5), batch_datetime="2026-06-05 00:00:00"
    ),
    make_post(
        tweet_id="11",
        batch_id=batch_id(5),
        batch_datetime="2026-6-4 0:0:0",
        like_count=99,
    ),
    make_post(tweet_id="", text="", **metrics(0, 0, 0, 0)),
    make_post(**metrics(0, 0, 1, 2)),
    make_post(**metrics(0, 2**63 - 1, 2**63 - 1, 2**63 - 1)),
    make_post(reply_count=-1, batch_id="A" * 32),
    *(make_post(batch_id=text) for text in ("", "a" * 31, "a" * 32 + "\n")),
    *(
        make_post(batch_datetime=text)
        for text in (
            "2026-02-30 00:00:00",
            "0000-01-01 00:00:00",
            "2026-01-01 24:00:00",
            "2026",
        )
    ),
]

VALID_PAYLOADS = [
    payload(),
    payload(),
    payload(lang=ABSENT, hashtags=ABSENT, extra=None, Lang="xx"),
    payload(id="１２３４５６７８９０", lang="ÑAH", hashtags=[" ", "a,b", "a"]),
    payload(text="😀" * 500, username="u" * 50, author_id=""),
    payload(public_metrics=metrics("007", 5.0, True, False, views=1)),
    payload(public_metrics=metrics(10_000_000, 0, 0, 0), created_at=TIMESTAMPS[1]),
    *(
        payload(text=text, id=f"200000000{n}")
        for n, text in enumerate(filter(None, TEXTS))
    ),
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    f"[{payload()}]",
    payload()[:-1],
    payload() + " x",
    payload(id=1000000001, text=None, lang=None),
    payload(id="123", text="", username="u" * 51, lang="en-GB"),
    payload(public_metrics=[1, 2, 3, 4], hashtags="a,b"),
    payload(public_metrics=metrics(-1, 10_000_001, 5.5, ABSENT)),
    *(
        payload(public_metrics=metrics(like_count=value))
        for value in (None, "1.5", "x", [1], 10**22)
    ),
    payload(hashtags=[None, "a", 7, ""]),
    payload(hashtags=["", ""]),
    payload(
        id=ABSENT, id_str="5", author_id=ABSENT, user={"id_str": "9"}, favorite_count=3
    ),
    payload(
        text=None, full_text="old", public_metrics=None, favorite_count=5.0, z=1, Z=2
    ),
    *(payload(created_at=timestamp) for timestamp in TIMESTAMPS[7:]),
]

# In order, the batches are: valid, mostly invalid, exactly at the quality threshold,
# just below it, empty, and missing from BATCHES.
RECORDS = [
    *make_records(
        VALID_PAYLOADS,
        [payload(), *INVALID_PAYLOADS],
        [*VALID_PAYLOADS[:4], None],
        [*VALID_PAYLOADS[:3], None],
        [],
        [payload()],
    ),
    {"record_id": 2**40, "batch_id": batch_id(1), "payload": payload()},
    {"record_id": -1, "batch_id": "no/hex: 100%", "payload": payload()},
]
BATCHES = [
    *make_batches(
        "2026-07-04 00:00:00",
        "2026-07-04 06:00:00",
        "2026-07-06 23:59:59.999999",
        "2026-07-07 00:00:00",
        "2026-07-08 00:00:00",
    ),
    {"batch_id": "no/hex: 100%", "started_at": parse_utc("2026-07-04 00:00:00.000001")},
]

RAW_FILES = [
    make_raw_file(1, f"[{','.join(VALID_PAYLOADS)}]"),
    make_raw_file(
        2, f"[{','.join([payload(), *INVALID_PAYLOADS[2:7], *INVALID_PAYLOADS[9:]])}]"
    ),
    make_raw_file(
        3, [*[make_nested_post()] * 4, None], batch_datetime="2026-7-2 6:0:0"
    ),
    make_raw_file(4, [make_nested_post()], batch_id=batch_id(1)),
    make_raw_file(5, [make_nested_post()], batch_id="A" * 32),
    make_raw_file(6, [make_nested_post()], batch_datetime="yesterday"),
    make_raw_file(
        7, [make_nested_post(public_metrics=metrics(2**63 - 1, 0, 0, 0), hashtags=[])]
    ),
    *(
        make_raw_file(10 + n, body)
        for n, body in enumerate(
            ["", "[]", "null", payload(), f"[{payload()}", f"[{payload()}]]"]
        )
    ),
]

FEED_EVENTS = [
    *[make_feed_event()] * 3,
    *(make_feed_event(**{field: None}) for field in make_nested_post()),
    *(
        make_feed_event(id=f"2{n}", text=text, username=text)
        for n, text in enumerate(TEXTS)
    ),
    *(
        make_feed_event(id=f"3{n}", created_at=timestamp)
        for n, timestamp in enumerate(TIMESTAMPS)
    ),
    make_feed_event(id="", text="RT @ann http://x", lang="EN", hashtags=[]),
    make_feed_event(
        id="x",
        text="y" * 501,
        hashtags=[None, "", " a\u00a0", "a", "a", "t" * 51, "c,d"],
    ),
    make_feed_event(
        id="4",
        hashtags=[f"t{n}" for n in range(11)],
        received_at=parse_utc("2026-06-21 10:00"),
    ),
    make_feed_event(
        id="4",
        hashtags=[None, None],
        received_at=parse_utc("2026-06-21 10:00:00.000001"),
    ),
    make_feed_event(
        id="5", public_metrics=metrics(None, None, None, None), hashtags=["x\r"]
    ),
    make_feed_event(
        id="5",
        public_metrics=metrics(-1, 0, 1, 2),
        received_at=parse_utc("2026-06-19 23:59"),
    ),
    make_feed_event(id="6", public_metrics=metrics(10_000_001, 0, 0, 0)),
    make_feed_event(**dict.fromkeys(make_nested_post())),
]

OBJECTS = [
    make_stored_object("tweets/a.parquet", 1, "2026-06-04 00:00:00"),
    make_stored_object("tweets-raw/a.json", 2, "2026-01-01"),
    make_stored_object("tweets/b/c.parquet", 0, "2026-06-03 23:59:59.999999"),
    make_stored_object("tweets-raw/b/c.json", 0),
    make_stored_object("tweets/.parquet", 2**40, "1969-12-31"),
    make_stored_object("tweets/d.json", 3, "2026-06-06"),
    make_stored_object("Tweets/e.parquet", 4, "2026-01-01"),
    make_stored_object("processed/f.json.parquet"),
    make_stored_object("raw/f.json.json", 0),
    make_stored_object("raw/two\nlines.json"),
    make_stored_object("tweets", 5, "2026-01-01"),
    make_stored_object("/rooted"),
]

ACCOUNT_VALUES = {
    "user_id": ["1", "1", None, "3"],
    "account_type": [
        "person",
        "business",
        "bot",
        "person",
        "business",
        "bot",
        "Person",
        "",
        None,
    ],
    "display_name": ["Ann", "", " ", "\u00a0o'neil-straße\t", "n" * 51],
    "email": ["ann@Mail.Example", "Desk <a.b@c.example>", "", "a..b@c.example", "a@b"],
    "website": [
        "HTTPS://Site.Example",
        "http://me:pw@[2001:DB8::5]:0080/x?y#z",
        "ftp://site.example",
        "http://site.example:65536",
        "http://site.example:",
        "http://site.example/\u00a0",
        "http://site.example\n",
        "https://",
        "https://site.example/" + "p" * 2063,
    ],
    "signed_up": [
        *TIMESTAMPS,
        "2026-07-04T07:00:00+07:00",
        "0001-01-01T00:00:00+01:00",
    ],
    "last_seen": [
        0,
        -1,
        20_000_000_000,
        20_000_000_001,
        -20_000_000_001,
        2**63 - 1,
        -(2**63),
    ],
    "daily_limit": [50, 0, None, -50, 2400, 2450, 51],
    "spam_score": [0.0, -0.0, 1.0, -0.1, float("nan"), float("inf"), float("-inf")],
    "ad_budget": [
        "0",
        "-0000999999.990",
        "1000000",
        "1.005",
        "1.",
        ".5",
        " 1",
        "1e3",
        "1" * 50,
    ],
    "card_number": [
        " 4111111111111111\t",
        "",
        "4111111111111112",
        "378282246310005",
        "5500000000000004",
        "411111111117",
        "000000000000",
        "4111-1111-1111-1111",
    ],
    "api_token": ["made-up", "x", ""],
}
ACCOUNTS = [
    {"record_id": record_id, **dict(zip(ACCOUNT_VALUES, values))}
    for record_id, values in enumerate(zip_longest(*ACCOUNT_VALUES.values()))
]

EDGE_CASE_TABLES = {
    "processed_posts": POSTS,
    "staged_posts": STAGED_POSTS,
    "landing_records": RECORDS,
    "landing_batches": BATCHES,
    "raw_files": RAW_FILES,
    "feed_posts": FEED_EVENTS,
    "stored_objects": OBJECTS,
    "account_records": ACCOUNTS,
    "sentiment_labels": [{"tweet_id": "1000000001", "label": "neutral", "rater": "r"}],
}
