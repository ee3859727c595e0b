import pytest

from marketlens.plans import logs, ratings, storage, text, trade, traffic
from tests.compare import assert_matches_sql

CASES = [
    (traffic.run_daily, traffic.DAILY_SQL, True),
    (traffic.run_by_dimension, traffic.BY_DIMENSION_SQL, True),
    (traffic.run_by_region, traffic.BY_REGION_SQL, False),
    (traffic.run_by_label, traffic.BY_LABEL_SQL, False),
    (traffic.run_weighted_mean, traffic.WEIGHTED_MEAN_SQL, False),
    (traffic.run_counter_profile, traffic.COUNTER_PROFILE_SQL, False),
    (trade.run_shop_scorecard, trade.SHOP_SCORECARD_SQL, False),
    (storage.run_shop_text_import, storage.SHOP_TEXT_IMPORT_SQL, False),
    (ratings.run_audience, ratings.AUDIENCE_SQL, False),
    (ratings.run_segment_top, ratings.SEGMENT_TOP_SQL, False),
    (ratings.run_top_items, ratings.TOP_ITEMS_SQL, False),
    (ratings.run_top_users, ratings.TOP_USERS_SQL, False),
    (ratings.run_top_by_gender, ratings.TOP_BY_GENDER_SQL, False),
    (ratings.run_band_best, ratings.BAND_BEST_SQL, False),
    (ratings.run_row_index, ratings.ROW_INDEX_SQL, False),
    (ratings.run_clean_titles, ratings.CLEAN_TITLES_SQL, False),
    (logs.run_status_counts, logs.STATUS_COUNTS_SQL, False),
    (logs.run_latency_histogram, logs.LATENCY_HISTOGRAM_SQL, False),
    (logs.run_access_rollup, logs.ACCESS_ROLLUP_SQL, False),
    (text.run_word_count, text.WORD_COUNT_SQL, False),
    (text.run_top_words, text.TOP_WORDS_SQL, False),
    (text.run_keywords, text.KEYWORDS_SQL, False),
    (text.run_grep, text.GREP_SQL, True),
    (text.run_inverted_index, text.INVERTED_INDEX_SQL, False),
]
IDS = [f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_reports_match_sql(spark, base, duck, job, sql, ordered):
    assert_matches_sql(job(spark, base), duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_reports_on_odd_rows(spark, odd, duck_odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=ordered)


def test_split_left_keeps_documents_without_pieces(spark):
    rows = [(1, "a,,b,,"), (2, ","), (3, ""), (4, None), (5, "hello"), (6, " ,x\n,")]
    got = text.split_left(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pieces = {d: [r.piece for r in got if r.doc_id == d] for d, _ in rows}
    assert pieces == {1: ["a", "", "b"], 2: [None], 3: [""], 4: [None], 5: ["hello"], 6: [" ", "x\n"]}
    assert {(r.piece, r.length, r.hash) for r in got} >= {("hello", 5, 99162322), ("", 0, 0), (None, None, None)}


def test_split_lateral_matches_java_rules(spark):
    # made-up turns for the test, including a character outside the BMP
    rows = [(1, 1, "Hello  world "), (1, 2, None), (2, 1, "   "), (3, 1, " a\U0001F600")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    got = [(r.piece, r.length, r.hash) for r in text.split_lateral(df).orderBy("conv_id", "turn").collect()]

    def jhash(s):
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
        return h - (1 << 32) if h >= 1 << 31 else h

    want = [(p, len(p.encode("utf-16-be")) // 2, jhash(p)) for p in ["Hello", "", "world", "", "a\U0001F600"]]
    assert got == want


def test_clean_title_examples(spark):
    df = spark.createDataFrame([(1, "ab-cdef-site_x"), (2, "short"), (3, None)], "movie_id long, title string")
    got = {r.movie_id: r.clean_title for r in ratings.clean_titles(df).collect()}
    assert got == {1: "Ab-cdef", 2: "Short", 3: ""}
