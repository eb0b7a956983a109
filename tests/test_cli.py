"""End-to-end CLI tests, from existing tables and raw files to a correlation matrix."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crowdtape.cli import main
from crowdtape.functions.dates import midnight_epoch
from crowdtape.jobs.ingest import FORUM_TABLES
from crowdtape.schemas import (
    COHORTS,
    COMMENTS,
    POST_LINKS,
    POSTS,
    PRICE_FIELDS,
    PRICES,
    STOCKS,
)
from crowdtape.sources.store import Store
from tests.support import assert_rows_equal, make_table_df, write_lines


def test_pipeline_builds_correlation_matrix_from_raw_files(
    spark, tmp_path, lexicon, weights, capsys
):
    tables_dir = tmp_path / "tables"
    store_args = ["--store", str(tmp_path / "store")]
    for table in FORUM_TABLES:
        df = make_table_df(spark, table, [{"symbol": "AB"}] if table == STOCKS else [])
        df.write.parquet(str(tables_dir / f"{table.name}.parquet"))
    lexicon.write.parquet(str(tables_dir / "lexicon.parquet"))
    weights.write.parquet(str(tables_dir / "model_weights.parquet"))
    write_lines(tmp_path / "classes.tsv", "0\tneutral", "1\tpositive", "2\tnegative")

    daily_inputs = {1: ("bad", 10), 2: ("flat", 20), 3: ("good", 30)}
    common_fields = {
        "subreddit": "pit",
        "author": "ann",
        "selftext": "",
        "num_comments": 1,
    }
    submissions = (
        {
            "id": f"p{day}",
            "title": f"{sentiment} $ab",
            "created_utc": midnight_epoch(date(2021, 3, day)),
            **common_fields,
        }
        for day, (sentiment, _) in daily_inputs.items()
    )
    dump_args = [
        *(
            "--submissions",
            write_lines(tmp_path / "submissions" / "a.jsonl", *submissions),
        ),
        *(
            "--comments",
            write_lines(
                tmp_path / "comments" / "a.jsonl",
                {"id": "c", "link_id": "t3_p1", "body": "AB"},
            ),
        ),
    ]
    bars = (
        f"2021-03-0{day},1,1,1,{close},1" for day, (_, close) in daily_inputs.items()
    )
    prices_dir = write_lines(tmp_path / "prices" / "ab_us_d.csv", "header", *bars)
    scorer_args = [
        "--scorers",
        str(tables_dir),
        "--class-file",
        str(tmp_path / "classes.tsv"),
        "--idioms",
    ]

    main(["import", *store_args, "--tables", str(tables_dir)], spark)
    main(["refresh", *store_args, *dump_args, *scorer_args, "--forum", "pit"], spark)
    main(["tag", *store_args], spark)
    main(["prices", *store_args, "--price-files", prices_dir], spark)
    main(["daily", *store_args], spark)
    main(["compact", *store_args], spark)
    main(
        [
            "correlate",
            *store_args,
            "--symbols",
            "AB",
            "--save-to",
            str(tmp_path / "matrix"),
        ],
        spark,
    )
    main(["audit", *store_args, "--save-to", str(tmp_path / "audit")], spark)
    main(
        [
            "sql",
            *store_args,
            "SELECT concat(id, ':', symbol) FROM comments_stocks_xref",
        ],
        spark,
    )

    matrix = spark.read.parquet(str(tmp_path / "matrix"))
    score_close_corr = matrix.filter((F.col("x") == "score") & (F.col("y") == "close"))
    assert_rows_equal(score_close_corr.select("symbol", "n", "corr"), [("AB", 3, 1)])
    assert {
        row.violations for row in spark.read.parquet(str(tmp_path / "audit")).collect()
    } == {0}
    assert "c:AB" in capsys.readouterr().out


def test_predefined_queries_run_by_name(spark, sample_data, capsys):
    main(
        ["query", "total_posts_per_day", "--tables", str(sample_data / "sf0.001")],
        spark,
    )
    assert "total_num_posts" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", "anywhere"], spark)


def test_labels_imported_store_and_runs_studies_for_custom_date_range(
    spark, tmp_path, lexicon, weights, caplog
):
    rng = random.Random(5)
    days = [datetime(2023, 3, 1) + timedelta(offset) for offset in range(16)]
    sentiments = [rng.choice(["good", "bad", "flat"]) for _ in days]
    rows_by_table = {
        POSTS: [
            {
                "id": str(day.day),
                "author": "ann",
                "created_at": day,
                "title": sentiment,
                "post_text": "",
            }
            for day, sentiment in zip(days, sentiments)
        ],
        COMMENTS: [{"id": "c", "body": "good"}],
        STOCKS: [{"symbol": "AB"}],
        POST_LINKS: [{"id": str(day.day), "symbol": "AB"} for day in days],
        PRICES: [
            {"symbol": "AB", "trade_date": day.date()}
            | {name: rng.randrange(99) for name in PRICE_FIELDS}
            for day in days
        ],
        COHORTS: [
            {"symbol": "AB", "cohort": "successful", "basket_id": 1, "symbol_pos": 0}
        ],
    }
    for table in rows_by_table:
        make_table_df(spark, table, rows_by_table[table]).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    lexicon.write.parquet(str(tmp_path / "lexicon.parquet"))
    weights.write.parquet(str(tmp_path / "model_weights.parquet"))
    write_lines(tmp_path / "classes.tsv", "0\tneutral", "1\tpositive", "2\tnegative")

    store_args = ["--store", str(tmp_path / "store")]
    study_args = [
        *store_args,
        "--label-column",
        "vader_score_title",
        "--window",
        "1",
        "--lag",
        "1",
    ]
    main(["import", *store_args, "--tables", str(tmp_path), "--with-prices"], spark)
    main(
        [
            "label",
            *store_args,
            "--scorers",
            str(tmp_path),
            "--class-file",
            str(tmp_path / "classes.tsv"),
        ],
        spark,
    )
    series_args = [
        "--symbols",
        "AB",
        "--basket",
        "AB",
        "--start",
        "2023-03-01",
        "--end",
        "2023-04-01",
    ]
    main(
        ["granger", *study_args, *series_args, "--save-to", str(tmp_path / "tests")],
        spark,
    )
    path_args = [
        "--cohorts",
        str(tmp_path / "cohorts.parquet"),
        "--output",
        str(tmp_path / "report"),
    ]
    main(
        ["report", *study_args, *path_args, "--period", "2023-03-01", "2023-04-01"],
        spark,
    )

    granger_counts = (
        spark.read.parquet(str(tmp_path / "tests"))
        .groupBy("symbol", "basket_id", "n", "status")
        .count()
    )
    assert_rows_equal(
        granger_counts, [("AB", None, 13, "ok", 10), (None, 1, 13, "ok", 10)]
    )
    report_df = Store.existing(spark, str(tmp_path / "report")).read("granger_pooled")
    assert_rows_equal(report_df.groupBy("n", "status").count(), [(13, "ok", 10)])
    assert "the result posters_series is empty" in caplog.text

    def run_command(*command):
        main([*command, *store_args, "--save-to", str(tmp_path / command[0])], spark)
        return spark.read.parquet(str(tmp_path / command[0]))

    tradable = [bar["open"] > 0 and bar["close"] > 0 for bar in rows_by_table[PRICES]]
    buy_dates = [
        (day.date(),)
        for day, sentiment, can_trade in zip(days[1:], sentiments, tradable[1:])
        if can_trade and sentiment == "good"
    ]
    backtest_df = run_command(
        "backtest", "--start", "2023-03-01", "--end", "2023-04-01"
    )
    assert_rows_equal(
        backtest_df.filter(F.col("num_bought") > 0).select("trade_date"), buy_dates
    )
    assert (
        run_command("peaks", *path_args[:2])
        .filter(F.col("bar_offset") == 0)
        .first()
        .mean_close_ratio
        == 1
    )
    assert_rows_equal(
        run_command("migration"), [("AB", date(2023, 3, 1), "newcomer", None, 1, 1)]
    )
