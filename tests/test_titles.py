"""Titles with typing errors, against comparing every pair."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reelflow.operators.spelling import join_within_edits
from reelflow.plans import catalog
from reelflow.plans.loads import media_store
from reelflow.plans.titles import misspelt_titles, misspelt_titles_job, recover_unmatched_sessions
from reelflow.sources import read_landed
from reelflow.workspace import new_run_dir
from tests.comparison import multiset


def edits_between(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def expected_rows(reported, catalog):
    """``reported`` maps unmatched titles to their sessions."""
    for title, sessions in reported.items():
        near = {other: edits for other in catalog if abs(len(other) - len(title)) < 3 and (edits := edits_between(title, other)) <= 2}
        for other, edits in near.items():
            yield title, other, edits, all(edits < e for o, e in near.items() if o != other), sessions


@pytest.mark.parametrize("most", [1, 2, 3])
def test_join_finds_all_pairs_within_the_edits(spark, most):
    rng = random.Random(most)
    texts = {"".join(rng.choices("aé😀 ", k=rng.randrange(12))) for _ in range(250)}
    base = "the long title of a movie that nobody ever finished watching"
    for _ in range(60):
        letters = list(base)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        texts.add("".join(letters))
    frame = spark.createDataFrame([(t,) for t in texts] + [(None,)], "a string")
    found = join_within_edits(frame, frame.withColumnRenamed("a", "b"), "a", "b", most).collect()
    assert {tuple(r) for r in found} == {(a, b, e) for a in texts for b in texts if (e := edits_between(a, b)) <= most}
    assert len(found) == len(set(found))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_misspelt_titles_of_the_landed_tables(spark, data_root, tables):
    source_dir = os.path.join(data_root, tables)
    sessions = read_landed(spark, source_dir, "viewing_sessions").groupBy(F.lower("movie_title")).count().collect()
    titles = {r[0].lower() for r in read_landed(spark, source_dir, "movie_catalog").select("title").collect() if r[0] is not None}
    reported = {title: count for title, count in sessions if title is not None and title not in titles}
    found = misspelt_titles_job(spark, source_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected_rows(reported, titles))
    assert any(r["sole_nearest"] for r in found)


def test_equally_near_titles_are_not_sole(spark):
    sessions = spark.createDataFrame([("Dunes", "a"), ("dunes", None), (None, "a"), ("dune", "b"), ("Alein", "c")], "movie_title string, user_email string")
    catalog = spark.createDataFrame([("Dune",), ("DUNE",), ("Dunks",), ("Dens",), ("Alien",), (None,)], "title string")
    assert {tuple(r) for r in misspelt_titles(sessions, catalog).collect()} == {
        ("dunes", "dune", 1, False, 2), ("dunes", "dunks", 1, False, 2), ("dunes", "dens", 2, False, 2), ("alein", "alien", 2, True, 1),
    }


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_recovered_sessions_join_the_streams_once(spark, data_root, tables):
    source_dir = os.path.join(data_root, tables)
    sessions, movies = (read_landed(spark, source_dir, name) for name in ("viewing_sessions", "movie_catalog"))
    meant = {r["title_key"]: r["catalog_title"] for r in misspelt_titles_job(spark, source_dir).where("sole_nearest").collect()}
    plain = multiset(catalog.enrich_sessions_job(spark, source_dir).collect())
    store = media_store(spark, new_run_dir(spark, "test-recovery"))
    for _ in range(2):
        recovered = recover_unmatched_sessions(store, sessions, movies).collect()
        assert recovered and all(meant[r["reported_title"]] == r["movie_title"] for r in recovered)
        assert multiset(store.read("streams").collect()) == plain + multiset(r[1:] for r in recovered)
    lost = store.read("uncorrected_sessions").select(F.lower("movie_title")).collect()
    known = {r[0].lower() for r in movies.select("title").collect() if r[0] is not None} | set(meant)
    assert len(lost) == sum(1 for r in sessions.select(F.lower("movie_title")).collect() if r[0] not in known)
