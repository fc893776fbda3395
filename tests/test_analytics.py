from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeload.operators import analytics
from tests.conftest import rows_of

# Activity rows made up for the test: a hot sender, ties, nulls and repeats.
ACTIVITY = (
    [("d1", "u_hot", "click")] * 30
    + [("d1", "u_b", "view")] * 3 + [("d1", "u_a", "view")] * 3
    + [("d1", None, "view")] * 4 + [("d1", "u_c", None)] * 2
    + [("d2", "u_a", "Click"), ("d2", "u_b", " view "), ("d2", "u_a", "Click")]
    + [("d1", f"u_{i:03d}", "scroll") for i in range(15)]
)


def activity_df(spark):
    return spark.createDataFrame(ACTIVITY, "ingested_date string, user_id string, action string")


def test_activity_by_action_brute_force(spark):
    got = rows_of(analytics.activity_by_action(activity_df(spark)))
    events, users = Counter(), defaultdict(set)
    for d, u, a in ACTIVITY:
        events[(d, a)] += 1
        if u is not None:
            users[(d, a)].add(u)
    want = sorted(((d, a, n, len(users[(d, a)])) for (d, a), n in events.items()), key=repr)
    assert got == want


def test_top_users_ties_and_share(spark):
    got = analytics.top_users_per_date(activity_df(spark), 3).where("ingested_date = 'd1'").orderBy("rank")
    rows = [(r["rank"], r.user_id, r.events) for r in got.collect()]
    assert rows == [(1, "u_hot", 30), (2, "u_a", 3), (3, "u_b", 3)]
    total = sum(1 for d, _, _ in ACTIVITY if d == "d1")
    assert got.first().share == 30 / total


def test_heavy_senders_and_daily_users(spark):
    heavy = {(r.ingested_date, r.user_id) for r in analytics.approx_heavy_senders(activity_df(spark), 0.05).collect()}
    counts = Counter((d, u) for d, u, _ in ACTIVITY if u is not None)
    totals = Counter(d for d, _, _ in ACTIVITY)
    assert heavy == {k for k, n in counts.items() if n >= 0.05 * totals[k[0]]}
    est = {r.ingested_date: r.users_estimate for r in analytics.approx_daily_users(activity_df(spark)).collect()}
    exact = {d: len({u for dd, u, _ in ACTIVITY if dd == d and u}) for d in totals}
    assert all(abs(est[d] - exact[d]) <= 2 for d in exact)


def test_duplicates_with_maps_and_nulls(spark):
    df = spark.createDataFrame(
        [("d1", "a", {"k": "1", "j": "2"}), ("d1", "a", {"j": "2", "k": "1"}), ("d1", None, None),
         ("d1", None, None), ("d2", "b", {})],
        "ingested_date string, id string, attrs map<string,string>")
    got = rows_of(analytics.duplicate_records(df, "t"))
    assert got == [("t", "d1", 4, 2, 2), ("t", "d2", 1, 1, 0)]


def test_rating_values(spark):
    # Ratings made up for the test.
    df = spark.createDataFrame([(r,) for r in ["4", "4.0", " 3", "", None, "6", "2.5", "x"]], "rating string")
    got = [r.v for r in df.select(analytics.rating_value(F.col("rating")).alias("v")).collect()]
    assert got == ["4", "4", "3", "missing", "missing", "invalid", "invalid", "invalid"]


def test_catalog_changes_and_lifecycle(spark):
    # Catalog snapshots made up for the test.
    rows = [
        ("d1", "p1", "A", 1.0, None, True), ("d1", "p2", "B", 2.0, "x", True),
        ("d2", "p1", "A", 1.0, None, True), ("d2", "p2", "B", 2.5, "x", True), ("d2", "p3", "C", 3.0, "y", None),
        ("d3", "p1", "A", 1.0, None, True), ("d3", "p1", "A", 1.0, None, True), ("d3", "p3", "C", 3.0, "y", None),
    ]
    df = spark.createDataFrame(rows, "ingested_date string, product_id string, name string, price double, "
                                     "category string, in_stock boolean")
    got = rows_of(analytics.catalog_snapshot_changes(df))
    assert got == sorted([
        ("d2", "d1", "p2", "changed"), ("d2", "d1", "p3", "added"), ("d3", "d2", "p2", "removed"),
    ], key=repr)
    life = {r.product_id: tuple(r)[1:] for r in analytics.product_lifecycle(df).collect()}
    assert life["p1"] == ("d1", "d3", 3, 4, False) and life["p2"] == ("d1", "d2", 2, 2, True)


def test_orphans(spark):
    cat = spark.createDataFrame([("d2", "p1"), ("d1", "p2")], "ingested_date string, product_id string")
    rev = spark.createDataFrame([("r1", "p1", "d1"), ("r2", "p1", "d2"), ("r3", None, "d3"), ("r4", "p9", "d3")],
                                "review_id string, product_id string, ingested_date string")
    got = rows_of(analytics.orphan_reviews(rev, cat))
    assert got == sorted([("r1", "p1", "d1"), ("r3", None, "d3"), ("r4", "p9", "d3")], key=repr)


def test_sample_is_repeatable(spark):
    df = spark.range(20000).withColumnRenamed("id", "n")
    a = rows_of(analytics.sample_rows(df, 0.01, 7))
    assert a == rows_of(analytics.sample_rows(df, 0.01, 7))
    assert abs(len(a) - 200) < 4 * (20000 * 0.01 * 0.99) ** 0.5
