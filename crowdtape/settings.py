"""Configuration for the standard study: forum, analysis periods and forward horizons."""

from crowdtape.functions.dates import Period

FORUM = "squeezeyard"
COLLECTION_PERIOD = Period.of("2020-12-01", "2022-01-01")

# Symbols that are also ordinary words, so they only match as cashtags (with a `$` prefix).
CASHTAG_ONLY = ("TODAY",)

TITLE_LABEL = "roberta_score_title"
TEXT_LABEL = "roberta_score_post_text"

# Forward windows, in trading days.
SHORT_WINDOW = 2
LONG_WINDOW = 5

PANEL_PERIOD = Period.of("2020-12-01", "2023-01-01")
CORRELATION_PERIODS = (
    Period.of("2020-12-01", "2022-01-01"),
    Period.of("2022-01-01", "2022-11-01"),
)
CAUSALITY_PERIOD = Period.of("2020-12-01", "2022-11-01")
CAUSALITY_LAG = 2
REPORT_YEARS = (2021, 2022)
FOLLOW_UP_PERIOD = Period.of("2021-07-01", "2023-02-01")

# Train/test split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = COLLECTION_PERIOD.end
