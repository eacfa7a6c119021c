"""Properties that hold for any input, checked on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from reelflow.operators import flatten_structs, orphan_values, struct_leaves, upsert
from reelflow.plans import vendor
from reelflow.sources import schemas
from reelflow.sources.schemas import BIGINT, STRING, struct

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
KEYED = struct(("k", STRING), ("v", BIGINT))
keys = st.sampled_from(["a", "b", "c", "d", None])
rows = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=6)


@SETTINGS
@given(table=rows, source=st.dictionaries(st.sampled_from(["a", "b", "c", "e"]), st.integers(0, 9), max_size=4))
def test_upsert_with_unique_keys_is_idempotent(spark, table, source):
    target = spark.createDataFrame(table, KEYED)
    src = spark.createDataFrame(list(source.items()), KEYED)
    once, first = upsert(target, src, ["k"])
    twice, second = upsert(spark.createDataFrame(once.collect(), KEYED), src, ["k"])
    if first == "loaded" and second == "loaded":
        assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


titles = st.sampled_from(["end", "END", "Up", "up", None, "Déjà vu"])


@SETTINGS
@given(
    reviews=st.lists(
        st.tuples(
            st.one_of(st.none(), st.lists(titles, max_size=4)),
            st.one_of(st.none(), st.lists(st.one_of(st.none(), titles), max_size=3)),
        ),
        max_size=5,
    )
)
def test_review_rows_are_kept_movies_times_books(spark, reviews):
    records = []
    expected = 0
    for movies, books in reviews:
        movie_rows = None if movies is None else [Row(id=1, title=t) for t in movies]
        book_rows = None if books is None else [None if t is None else Row(id="b", metadata=Row(pages=None, title=t)) for t in books]
        records.append(("2026-01-01", None, None, "text", movie_rows, book_rows, None))
        kept = 0 if movies is None else sum(1 for t in movies if t is not None and t != "end")
        expected += kept * (0 if books is None else len(books))
    feed = spark.createDataFrame(records, schemas.REVIEW_FEED)
    assert vendor.normalize_reviews(vendor.flatten_feed(feed)).count() == expected


def test_flatten_keeps_every_leaf(spark):
    for schema in [schemas.AUTHOR_FEED, schemas.BOOK_FEED, schemas.REVIEW_FEED]:
        df = spark.createDataFrame([], schema)
        assert flatten_structs(df).columns == [path[-1] for path in struct_leaves(schema)]


@SETTINGS
@given(children=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a "])), max_size=8),
       parents=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "x"])), max_size=4))
def test_matched_and_orphan_rows_partition_the_child(spark, children, parents):
    child = spark.createDataFrame([(c,) for c in children], "author string")
    parent = spark.createDataFrame([(p,) for p in parents], "name string")
    orphans = {r["value"]: r["rows"] for r in orphan_values(child, "author", parent, "name").collect()}
    matched = sum(1 for c in children if c is not None and c in set(parents))
    assert sum(orphans.values()) + matched == len(children)
    assert set(orphans) == {c for c in children if c is None or c not in set(parents)}


def _brute_force_peaks(intervals):
    """Per day: the most intervals open at one instant, and the first such instant."""
    import datetime as dt

    events = {}
    for start, end in intervals:
        day = start.date()
        while dt.datetime.combine(day, dt.time()) < end:
            midnight = dt.datetime.combine(day, dt.time())
            candidates = {max(start, midnight)}
            candidates |= {s for s, e in intervals if midnight <= s < midnight + dt.timedelta(days=1)}
            events.setdefault(day, set()).update(candidates)
            day += dt.timedelta(days=1)
    peaks = {}
    for day, instants in events.items():
        best = None
        for t in sorted(instants):
            open_now = sum(1 for s, e in intervals if s <= t < e)
            if best is None or open_now > best[0]:
                best = (open_now, t)
        peaks[day] = best
    return peaks


@SETTINGS
@given(
    spans=st.lists(
        st.tuples(st.integers(0, 3 * 24 * 60), st.integers(1, 2 * 24 * 60)), min_size=1, max_size=8
    )
)
def test_peak_concurrency_equals_brute_force(spark, spans):
    import datetime as dt

    from reelflow.plans.concurrency import peak_concurrency

    base = dt.datetime(2026, 3, 1)
    intervals = [(base + dt.timedelta(minutes=a), base + dt.timedelta(minutes=a + b)) for a, b in spans]
    intervals.append((base + dt.timedelta(days=1) - dt.timedelta(microseconds=1), base + dt.timedelta(days=1)))
    df = spark.createDataFrame(intervals, "start_at timestamp, end_at timestamp")
    got = {r["view_date"]: (r["peak_sessions"], r["peak_at"]) for r in peak_concurrency(df).collect()}
    assert got == _brute_force_peaks(intervals)


@SETTINGS
@given(scores=st.lists(st.integers(0, 4), min_size=0, max_size=40), with_null=st.booleans())
def test_global_rank_follows_the_order(spark, scores, with_null):
    from pyspark.sql import functions as F

    from reelflow.operators.ranking import global_rank

    rows = [(f"t{i:03d}", s) for i, s in enumerate(scores)]
    if with_null:
        rows.append((None, 2))
    df = spark.createDataFrame(rows, "name string, score int")
    ranked = global_rank(df, [F.col("score").desc(), F.col("name").asc_nulls_last()], "position", partitions=4)
    got = {(r["name"], r["score"]): r["position"] for r in ranked.collect()}
    expected_order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert got == {row: i + 1 for i, row in enumerate(expected_order)}


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([1, 2, 3]),
            st.one_of(st.none(), st.sampled_from(["a", "b"])),
            st.one_of(st.none(), st.lists(st.sampled_from(["x", "y"]), max_size=2)),
        ),
        max_size=12,
    )
)
def test_exact_repeats_equal_counting(spark, rows):
    import datetime as dt

    from reelflow.plans.vendor import exact_repeats_per_delivery

    base = dt.datetime(2026, 1, 5)
    data = [(base + dt.timedelta(days=7 * d), text, tags) for d, text, tags in rows]
    df = spark.createDataFrame(data, "delivered_at timestamp, text string, tags array<string>")
    got = {r["delivered_at"]: r["exact_repeats"] for r in exact_repeats_per_delivery(df).collect()}
    expected = {}
    for delivery in {row[0] for row in data}:
        copies = [(t, tuple(g) if g is not None else None) for d, t, g in data if d == delivery]
        repeats = len(copies) - len(set(copies))
        if repeats:
            expected[delivery] = repeats
    assert {d: n for d, n in got.items() if n} == expected


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["m1", "m2"]),
            st.one_of(st.none(), st.sampled_from(["b1", "b2"])),
            st.integers(0, 2),
            st.one_of(st.none(), st.integers(0, 3)),
            st.one_of(st.none(), st.integers(1, 5)),
            st.one_of(st.none(), st.sampled_from(["neg", "POS"])),
            st.one_of(st.none(), st.sampled_from(["a", "b"])),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_latest_versions_pick_by_the_stated_order(spark, rows):
    import datetime as dt

    from reelflow.plans.vendor import latest_review_versions
    from reelflow.sources import schemas as s

    base = dt.datetime(2026, 1, 5)
    data = [
        (text, movie, book, base, None if upd is None else base + dt.timedelta(days=upd), label, rate,
         base + dt.timedelta(days=7 * delivery))
        for movie, book, delivery, upd, rate, label, text in rows
    ]
    schema = s.extend(s.REVIEWS, ("delivered_at", s.TIMESTAMP))
    got = {(r["movie_title"], r["book_name"]): (r["delivered_at"], r["updated_at"], r["rate"], r["label"], r["text"], r["versions"])
           for r in latest_review_versions(spark.createDataFrame(data, schema)).collect()}

    def rank(row):
        # NULL lowest in every position.
        return tuple((value is not None, value) for value in (row[7], row[4], row[6], row[5], row[0]))

    expected = {}
    for key in {(r[1], r[2]) for r in data}:
        group = [r for r in data if (r[1], r[2]) == key]
        best = max(group, key=rank)
        expected[key] = (best[7], best[4], best[6], best[5], best[0], len({r[7] for r in group}))
    assert got == expected


@SETTINGS
@given(arrays=st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["a", "", "fr-ca", "a"])), max_size=4)), max_size=6))
def test_joined_slugs_skip_nulls_and_keep_the_rest(spark, arrays):
    from pyspark.sql import functions as F

    from reelflow.operators import join_array_field

    rows = [(i, None if a is None else [None if s is None else Row(id=None, label=None, slug=s) for s in a])
            for i, a in enumerate(arrays)]
    df = spark.createDataFrame(rows, "i int, nationalities array<struct<id: string, label: string, slug: string>>")
    got = {r["i"]: r["joined"] for r in df.select("i", join_array_field(F.col("nationalities"), "slug").alias("joined")).collect()}
    expected = {i: ",".join(s for s in (a or []) if s is not None) for i, a in enumerate(arrays)}
    assert got == expected
