"""Edge-case rows for the input tables. All of them, including the malformed ones, are synthetic test data."""

from datetime import date, datetime, timedelta

from crowdtape import schemas
from crowdtape.functions.dates import midnight_epoch

MARCH_START_EPOCH = midnight_epoch(date(2021, 3, 1))
START = midnight_epoch(date(2020, 12, 1))
END = midnight_epoch(date(2022, 1, 1))
SECONDS_PER_YEAR = 365 * 86_400

TEXTS = [
    None,
    "",
    " \t\n",
    "!!! ??? ...",
    "good bad",
    "not very GOOD!!!!! but barely bad??",
    "very good not\u0085bad​good",
    "NAÏVE 🚀 🚀🚀 'good' a",
    "goodK badİx",
    "httpd  http://x\ngood word a\nhttp://bad (http://good) HTTP://good ",
    "ZUQ's (KVEX) $zuq zuq ZUQX _ZUQ ZUQ_ éQV $$juxo TODAY",
    "$today $Brk2 Brk2 BRK2 a$flat $toolong $newco $newco_ $5",
    "good " * 512,
    "bad " * 300 + "good " * 700,
    'quote " backslash \\ line\r\nbreak',
]
POSITIVE_LABELS = dict.fromkeys(schemas.POST_LABEL_COLUMNS, "positive")
SENTIMENT_CYCLE = (
    "positive",
    "negative",
    "neutral",
    "neutral",
    "positive",
    "negative",
    "negative",
)


def _make_submission(
    id, created_utc=MARCH_START_EPOCH, retrieved_utc=MARCH_START_EPOCH, **overrides
):
    defaults = {
        "subreddit": "SQUEEZEyard",
        "author": "ann",
        "title": "ZUQ good",
        "selftext": "",
        "num_comments": 1,
    }
    return {
        "id": id,
        "created_utc": created_utc,
        "retrieved_utc": retrieved_utc,
        **defaults,
        **overrides,
    }


def _make_comment(
    id,
    parent_id,
    link_id="t3_x0",
    created_utc=MARCH_START_EPOCH,
    retrieved_utc=MARCH_START_EPOCH,
    **overrides,
):
    timestamps = {"created_utc": created_utc, "retrieved_utc": retrieved_utc}
    return {
        "id": id,
        "parent_id": parent_id,
        "link_id": link_id,
        "author": "bo",
        "body": "$zuq",
        **timestamps,
        **overrides,
    }


def _make_bar(symbol, day, price, volume=100):
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    return {
        "symbol": symbol,
        "trade_date": date(2021, 3, 1) + timedelta(day),
        **prices,
        "volume": volume,
    }


def _make_daily_post(day):
    labels = dict.fromkeys(
        schemas.POST_LABEL_COLUMNS, SENTIMENT_CYCLE[day % len(SENTIMENT_CYCLE)]
    )
    return {
        "id": f"d{day}",
        "author": f"u{day % 3}",
        "created_at": datetime(2021, 3, 1) + timedelta(day),
        **labels,
    }


PRICE_LINES = [
    "2021-03-01,1,1,1,1,1",
    "2021-03-02,1,2,3,4,5",
    "",
    "2021-03-02,,,,,",
    "2021-03-02,9,9,9,9,9.5",
    "2021-02-30,1,1,1,1,1",
    "2021-3-03,1,1,1,1,1",
    "2021-03-04, 1,1,1,1,1",
    '2021-03-05,"1",1,1,1,1',
    "2021-03-06,-1,1e3,.5,1.,1",
    "2021-03-07,1,1,1,1,999999999999999999",
    "2021-03-08,1,1,1,1,1000000000000000000",
    "2021-03-09,1,1,1,1,1\n",
    "2021-03-10,1,1,1,1,1 ",
    "2021-03-11,٣,1,1,1,1",
]

EDGE_CASE_ROWS = {
    schemas.RAW_SUBMISSIONS: [
        *(
            _make_submission(f"s{k}", title=text, selftext=TEXTS[k - 1])
            for k, text in enumerate(TEXTS)
        ),
        *(
            _make_submission(f"t{k}", time)
            for k, time in enumerate([START, START - 0.25, END, END - 0.25, None, -1.0])
        ),
        _make_submission("moved", subreddit="elsewhere"),
        _make_submission("moved", retrieved_utc=MARCH_START_EPOCH + SECONDS_PER_YEAR),
        _make_submission("x0", title="stored already"),
        _make_submission(
            "late",
            retrieved_utc=MARCH_START_EPOCH + 2 * SECONDS_PER_YEAR,
            author="[deleted]",
        ),
        _make_submission("ididid🚀"),
        _make_submission("idididid"),
    ],
    schemas.RAW_COMMENTS: [
        _make_comment("self", "t1_self"),
        _make_comment("ring1", "t1_ring2"),
        _make_comment("ring2", "t1_ring3"),
        _make_comment("ring3", "t1_ring1"),
        _make_comment("below", "t1_ring1"),
        _make_comment("lost", "t1_nobody"),
        _make_comment("under", "t1_lost"),
        _make_comment("blank", "t3_", link_id="t3_"),
        _make_comment("plain", "x0", link_id="x0"),
        _make_comment("x0", None, link_id="t3_t3_x0"),
        _make_comment(
            "early", "t3_late", "t3_late", created_utc=MARCH_START_EPOCH + 86_399.5
        ),
        _make_comment(
            "early",
            "t3_x0",
            "t3_x0",
            retrieved_utc=MARCH_START_EPOCH + SECONDS_PER_YEAR,
        ),
        _make_comment(
            "dayend", "t3_late", "t3_late", created_utc=MARCH_START_EPOCH + 86_400
        ),
        _make_comment(
            "before", "t3_late", "t3_late", created_utc=MARCH_START_EPOCH - 1
        ),
        _make_comment("millis", "t3_x0", created_utc=MARCH_START_EPOCH * 1000),
        _make_comment("far", "t3_x0", created_utc=253_402_300_799.0, author=""),
    ],
    schemas.PRICE_FILES: [
        {"file_name": name, "line_no": line_no, "line": line}
        for name in (
            "flat_us_d.csv",
            "FLAT_us_d.csv",
            "a1_us_d.csv",
            "_us_d.csv",
            "a/b_us_d.csv",
            "ab_us_d.csv.gz",
        )
        for line_no, line in enumerate(PRICE_LINES, start=1)
    ],
    schemas.POSTS: [
        {
            "id": "x0",
            "num_comments": 3,
            "author": "",
            "created_at": datetime(2021, 12, 31, 23, 59, 59),
            **POSITIVE_LABELS,
        },
        {
            "id": "x1",
            "author": "Ann",
            "created_at": datetime(2022, 1, 1),
            **POSITIVE_LABELS,
        },
        {
            "id": "x2",
            "author": "ann",
            "created_at": datetime(2022, 1, 1),
            **POSITIVE_LABELS,
            "vader_score_title": "Positive",
        },
        {"id": "x3", "author": "ann", **POSITIVE_LABELS},
        {"id": "much too long", "num_comments": -1},
        *(
            {"id": f"p{k}", "title": text, "post_text": TEXTS[k - 1]}
            for k, text in enumerate(TEXTS)
        ),
        *map(_make_daily_post, range(40)),
    ],
    schemas.COMMENTS: [
        *(
            {"id": f"c{k}", "body": text, "roberta_score_body": "negative"}
            for k, text in enumerate(TEXTS)
        ),
        {
            "id": "y0",
            "parent_id": "x1",
            "author": "",
            "created_at": datetime(2021, 1, 1, 0, 0, 0, 250_000),
        },
        {
            "id": "y1",
            "parent_id": "x1",
            "author": "Ann",
            "vader_score_body": "?",
            "roberta_score_body": "?",
        },
    ],
    schemas.STOCKS: [
        {"symbol": symbol} for symbol in ("FLAT", "LINE", "TINY", "Brk2", "TOOLONG")
    ],
    schemas.POST_LINKS: [
        {},
        {"id": "x0"},
        {"symbol": "ZUQ"},
        *(
            {"id": id, "symbol": "ZUQ"}
            for id in ("x0", "x0", "x0", "x1", "x2", "x3", "much too long")
        ),
        {"id": "x1", "symbol": "unlisted"},
        *(
            {"id": f"d{day}", "symbol": symbol}
            for day in range(40)
            for symbol in ("FLAT", "LINE", "TINY", "BRIEF")
        ),
    ],
    schemas.PRICES: [
        *(_make_bar("FLAT", day, 0.1, 0) for day in range(40)),
        *(_make_bar("LINE", day, day / 10, 5_000_000_000 + day) for day in range(40)),
        *(_make_bar("BRIEF", day, 1.0 + day * day % 7) for day in range(16)),
        _make_bar("TINY", 9, None, None),
        _make_bar("TINY", 30, 7.0),
    ],
    schemas.COHORTS: [
        {"symbol": "FLAT", "cohort": "successful", "basket_id": -1, "symbol_pos": 0},
        {"symbol": "TINY", "cohort": "successful", "basket_id": -1, "symbol_pos": 4},
        {"symbol": "NOBAR", "cohort": "unsuccessful", "basket_id": -1, "symbol_pos": 5},
        {"symbol": "LINE", "cohort": "successful", "basket_id": -1, "symbol_pos": 9},
        {"symbol": "QUIET", "cohort": "undecided", "basket_id": -2, "symbol_pos": 0},
    ],
}
