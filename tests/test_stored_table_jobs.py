"""Jobs over the stored tables equal SQL statements run in DuckDB over the
stored tables' files."""

import os

import duckdb
import pytest

from reelflow.plans import audit
from reelflow.plans.loads import build_media_tables
from reelflow.sources import schemas
from tests.comparison import LANDED_TABLES, multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_root):
    source_dir = os.path.join(data_root, request.param)
    return source_dir, build_media_tables(spark, source_dir)


def _duck(store, source_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name + '.parquet')}')")
    for name in audit.STORED_TABLES:
        columns = ", ".join(schemas.STORED[name].names)
        con.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM read_parquet('{store.location(name)}/**/*.parquet')")
    result = con.sql(sql)
    return list(result.columns), result.fetchall()


def _check(df, store, source_dir, sql):
    columns, rows = _duck(store, source_dir, sql)
    assert df.columns == columns
    assert multiset(tuple(r) for r in df.collect()) == multiset(rows)


def test_audit(built):
    source_dir, store = built
    t = {n: store.read(n) for n in audit.STORED_TABLES}
    _check(audit.audit_media_tables(t["movies"], t["books"], t["reviews"], t["authors"]), store, source_dir,
           audit.AUDIT_MEDIA_TABLES_SQL)
    _check(audit.check_tables_not_empty(t), store, source_dir, audit.TABLES_NOT_EMPTY_SQL)
    _check(audit.orphan_book_authors(t["books"], t["authors"]), store, source_dir, audit.ORPHAN_BOOK_AUTHORS_SQL)
    _check(audit.orphan_review_books(t["reviews"], t["books"]), store, source_dir, audit.ORPHAN_REVIEW_BOOKS_SQL)
    _check(audit.catalog_expansion_candidates(t["reviews"], t["movies"]), store, source_dir,
           audit.CATALOG_EXPANSION_CANDIDATES_SQL)
    _check(audit.orphan_key_samples(t["movies"], t["books"], t["reviews"], t["authors"]), store, source_dir,
           audit.ORPHAN_KEY_SAMPLES_SQL)


class _ReplayStore:
    """Stored tables, with the replayed books and authors written beside them."""

    def __init__(self, store, frames):
        self.store = store
        self.paths = {}
        for name, df in frames.items():
            path = f"{store.root}/replayed-{name}"
            df.write.mode("overwrite").parquet(path)
            self.paths[name] = path

    def location(self, name):
        return self.paths.get(name) or self.store.location(name)
