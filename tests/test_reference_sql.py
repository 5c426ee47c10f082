"""Queries whose result SQL can state, compared with that SQL run by DuckDB
over the same tables."""

import glob
import os

import duckdb
import pytest

from cardloom import jobs
from cardloom.functions import cards
from cardloom.plans import card_files, prices
from cardloom.sources import landing

CASES = [
    (jobs.set_manifest_scan, landing.MANIFEST_SET_IDS_SQL),
    (jobs.pending_sets, landing.PENDING_SETS_SQL),
    (jobs.price_feed_scan, prices.FEED_APPLICATION_ORDER_SQL),
    (jobs.batch_gate, prices.FEED_FILE_GATE_SQL),
    (jobs.set_id_from_file, cards.LISTED_FILE_SET_IDS_SQL),
    (jobs.set_display_name, cards.SET_DISPLAY_NAMES_SQL),
    (jobs.price_cast, cards.PRICE_CAST_SQL),
    (jobs.envelope_unwrap, card_files.DOCUMENT_SHAPES_SQL),
    (jobs.card_file_scan, card_files.LISTED_FILES_SQL),
]


def _views(data_dir):
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _rows(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, which, query, sql):
    data_dir = small_dir if which == "small" else odd_dir
    want = _rows(_views(data_dir).sql(sql).fetchall())
    got = _rows(query(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_card_explode_follows_document_shapes(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    shapes = _views(data_dir).sql(card_files.DOCUMENT_SHAPES_SQL).fetchall()
    want = sorted(
        (b, f, p) for b, f, kind, n in shapes if kind in ("array", "envelope") for p in range(n)
    )
    rows = jobs.card_explode(spark, data_dir).collect()
    assert sorted((r.batch_no, r.file_name, r.pos) for r in rows) == want
    assert all(r.element is not None for r in rows)
