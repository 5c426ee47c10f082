"""Gold star, declared model, the SQL load path and the streams on the small tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cardloom import jobs
from cardloom.operators import quality as Q
from cardloom.plans import gold as G
from cardloom.plans import loads as L
from cardloom.plans import silver as S
from cardloom.sources import tables as T
from cardloom.streaming import loads as SL
from cardloom.workspace import new_run_dir

# The star summary stated in SQL over the resolved facts.
STAR_SUMMARY_SQL = """
SELECT set_id, rarity_name, count(*) AS cards, count(market_price) AS priced_cards,
       sum(market_price) AS total_price, max(hp_value) AS max_hp
FROM facts GROUP BY set_id, rarity_name
"""


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return jobs._star(spark, odd_dir, "test_star")


def test_facts_one_per_card_keys_dense(star):
    silver, prices, gold, _ = star
    n = silver.cards.count()
    stats = gold.facts.agg(F.count(F.lit(1)), F.min("fact_key"), F.max("fact_key"),
                           F.count_distinct("fact_key"), F.count_distinct("card_id")).first()
    assert tuple(stats) == (n, 1, n, n, n)
    assert gold.fact_rows == n


def test_dimensions_unique_and_null_rarity_unkeyed(star):
    silver, _, gold, _ = star
    assert gold.dim_rarity.filter(F.col("rarity_name").isNull()).count() == 0
    for dim, key in ((gold.dim_sets, "set_key"), (gold.dim_rarity, "rarity_key")):
        assert dim.select(key).distinct().count() == dim.count()
    null_rarity = silver.cards.filter(F.col("rarity").isNull()).count()
    assert gold.facts.filter(F.col("rarity_key").isNull()).count() == null_rarity


def test_second_gold_load_keeps_members(star):
    silver, prices, gold, run = star
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    again = L.gold_load(cards, silver.sets, f"{run}/gold_again", gold.dim_sets, gold.dim_rarity)
    assert again.dim_sets.exceptAll(gold.dim_sets).isEmpty()
    assert again.dim_rarity.exceptAll(gold.dim_rarity).isEmpty()
    assert again.fact_rows == gold.fact_rows


def test_star_summary_matches_sql(star):
    _, _, gold, _ = star
    con = duckdb.connect()
    con.register("facts", gold.resolved.select(
        "set_id", "rarity_name", "hp_value", "market_price").toPandas())
    want = sorted(con.sql(STAR_SUMMARY_SQL).fetchall(), key=_group)
    got = sorted((tuple(r) for r in G.star_summary(gold.resolved).collect()), key=_group)
    assert got == want


def _group(row):
    return (str(row[0]), str(row[1]))


def test_stored_tables_pass_every_rule(spark, star):
    from cardloom import schemas as SC

    silver, prices, gold, _ = star
    stored = prices.cards.drop("winning_file", "winning_line").join(
        silver.silver_cards.select("card_id", "artist_id"), "card_id")
    tables = {"silver_artists": silver.artists, "silver_sets": silver.sets,
              "silver_cards": stored, "dim_sets": gold.dim_sets,
              "dim_rarity": gold.dim_rarity, "fact_cards": gold.facts}
    assert Q.table_violations({t: SC.conform(d, t) for t, d in tables.items()}).isEmpty()


def test_elt_path_matches_dataframe_path(spark, odd_dir):
    assert jobs.etl_elt_reconcile(spark, odd_dir).isEmpty()


def test_declared_model_passes_every_rule(spark, small_dir):
    from cardloom import schemas as SC

    _, _, model, run = jobs._declared(spark, small_dir, "test_declared")
    tables = {}
    for t in SC.TABLES:
        layer = "silver" if t in SC.SILVER else "gold"
        tables[t] = spark.read.parquet(f"{run}/model/{layer}/{t}")
    assert Q.table_violations(tables).isEmpty()
    facts = model.gold.resolved
    assert facts.filter(F.col("artist_name").isNull()).count() == 0
    assert facts.count() == tables["silver_cards"].count()


def test_card_stream_restart_equals_batch(spark, small_dir):
    files = T.card_files(spark, small_dir)
    run = new_run_dir(spark, "test_card_stream")
    batches = sorted(r[0] for r in files.select("batch_no").distinct().collect())
    first, rest = batches[:1], batches[1:]
    SL.land_card_runs(files.filter(F.col("batch_no").isin(first)), f"{run}/landing")
    SL.run_card_stream(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt")
    done = SL.committed_batches(spark, f"{run}/state")
    # A restart with nothing new lands and processes nothing.
    SL.run_card_stream(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt")
    assert SL.committed_batches(spark, f"{run}/state") == done
    SL.land_card_runs(files.filter(F.col("batch_no").isin(rest)), f"{run}/landing")
    streamed = SL.run_card_stream(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt")
    batch = L.silver_load(files, f"{run}/batch")
    assert streamed.cards.exceptAll(batch.cards).isEmpty()
    assert batch.cards.exceptAll(streamed.cards).isEmpty()


def test_price_stream_equals_batch_and_resumes(spark, small_dir):
    work = new_run_dir(spark, "test_price_stream")
    batch = jobs.market_price_load(spark, small_dir)
    assert not batch.filter("market_price is not null").isEmpty()
    for _ in range(2):  # the second call finds every feed file applied
        streamed = jobs.price_feed_stream(spark, small_dir, work)
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
        assert len(SL.committed_batches(spark, f"{work}/state")) == 1


def test_late_feed_lines_are_reported_and_change_nothing(spark, small_dir):
    work = new_run_dir(spark, "test_late_lines")
    feed = T.price_feed(spark, small_dir)
    cards = feed.select("card_id", F.lit(None).cast("decimal(10,2)").alias("market_price")).distinct()

    def run():
        return SL.run_price_stream(spark, f"{work}/landing", f"{work}/state", f"{work}/ckpt", cards)

    SL.land_feed_files(feed.filter("line_no % 5 > 0"), f"{work}/landing")
    _, applied = run()
    assert SL.late_lines(spark, f"{work}/state") is None
    SL.land_feed_files(feed, f"{work}/landing")
    _, applied_after = run()
    assert applied_after.exceptAll(applied).isEmpty()
    late = SL.late_lines(spark, f"{work}/state").select("feed_file", "line_no")
    missed = feed.filter("line_no % 5 = 0").select("feed_file", "line_no")
    assert late.exceptAll(missed).isEmpty() and missed.exceptAll(late).isEmpty()


def test_landing_again_lands_nothing_twice(spark, small_dir, tmp_path):
    tables = tmp_path / "tables"  # the small tables without the card files of two fetched sets
    for name in ("set_manifest", "set_fetches"):
        getattr(T, name)(spark, small_dir).write.parquet(f"{tables}/{name}.parquet")
    good = T.set_fetches(spark, small_dir).filter("status = 200 and try_parse_json(body) is not null")
    known = T.set_manifest(spark, small_dir).join(good, "set_id", "left_semi")
    missing = [r.set_id for r in known.select("set_id").distinct().orderBy("set_id").limit(2).collect()]
    T.card_files(spark, small_dir).filter(
        ~F.col("file_name").isin([f"{s}.json" for s in missing])).write.parquet(f"{tables}/card_files.parquet")

    first = {r.set_id: r for r in jobs.bronze_landing(spark, str(tables), f"{tmp_path}/cards").collect()}
    landed = {s: r.document for s, r in first.items() if r.state == "landed_now"}
    assert landed.keys() >= set(missing)
    assert len(first) == T.set_manifest(spark, small_dir).select("set_id").distinct().count()
    files = {p.name: p.read_text().strip() for p in (tmp_path / "cards").glob("[!.]*")}
    assert files == {f"{s}.json": document for s, document in landed.items()}
    again = {r.set_id: r.state for r in jobs.bronze_landing(spark, str(tables), f"{tmp_path}/cards").collect()}
    assert again == {s: "landed" if s in landed else r.state for s, r in first.items()}


def test_a_folder_of_card_files_loads_as_the_table_does(spark, small_dir, tmp_path):
    files = T.card_files(spark, small_dir)
    one_run = files.filter(F.col("batch_no") == files.agg(F.min("batch_no")).first()[0])
    for row in one_run.dropDuplicates(["file_name"]).filter("body is not null").collect():
        (tmp_path / row.file_name).write_text(row.body, encoding="utf-8", newline="")
    run = new_run_dir(spark, "test_card_folder")
    from_table = L.silver_load(one_run, f"{run}/table").cards
    from_folder = L.silver_load(T.card_folder(spark, str(tmp_path)), f"{run}/folder").cards
    assert not from_table.isEmpty()
    assert from_table.exceptAll(from_folder).isEmpty() and from_folder.exceptAll(from_table).isEmpty()


def test_csv_feed_round_trip_keeps_odd_text(spark, tmp_path):
    from cardloom.plans import prices as P

    # Made-up feed rows with commas, quotes and trailing spaces.
    rows = [("a,1", 's"1', "1.00"), ("b ", "s\n2", "2.50"), ("c", None, "3.10")]
    feed = spark.createDataFrame(rows, "card_id string, set_id string, market_price_usd string")
    path = str(tmp_path / "feed.csv")
    P.write_feed_csv(feed, path)
    P.write_feed_csv(feed, path)
    back = P.read_feed_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
