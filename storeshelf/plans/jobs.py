"""Jobs that write tables, run streams or train models, as functions of (spark, data_dir).

Each call works in a new folder under the session's shared checkpoint folder
(`storeshelf.session.work_dir`), runs the job once over everything available,
and returns the stored result read back. The folder of catalogue tables is only
read. Restarts and reruns of these jobs are exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.operators import approx, changes, learning, models, potential, profiling
from storeshelf.plans import refresh
from storeshelf.plans.marts import layers, layers_from_raw
from storeshelf.plans.queries import AS_OF_YEAR
from storeshelf.session import lasting_dir, work_dir
from storeshelf.sources import incremental, jdbc
from storeshelf.sources import listings as src
from storeshelf.sources import tables
from storeshelf.streaming import change_feed


# ---- ingest and cleaning ----------------------------------------------------------------------

def raw_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write R as a full refresh, reconcile the row counts, and return the written table."""
    out = work_dir(spark, "raw_listing_ingest")
    return refresh.ingest_raw(src.read_listings(spark, data_dir), f"{out}/raw_listings")


def incremental_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental ingest until no snapshot file is left unloaded; return the raw table."""
    root = work_dir(spark, "incremental_listing_ingest")
    listings = src.read_listings(spark, data_dir)
    manifest = src.read_listing_files(spark, data_dir)
    while incremental.ingest_new_files(spark, listings, root, manifest) > 0:
        pass
    return incremental.read_raw_table(spark, root)


def listing_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean R behind the five-check gate; the clean rows whether or not the gate let them be written."""
    out = work_dir(spark, "listing_cleaning")
    raw = src.raw_listings(spark, data_dir)
    outcome = refresh.clean_and_gate(raw, f"{out}/clean_sales", raise_on_failure=False)
    return outcome.clean


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with sketch-based group medians for the weight fill."""
    return layers_from_raw(src.raw_listings(spark, data_dir), AS_OF_YEAR, approximate_median=True).clean


# ---- the star schema as stored tables ----------------------------------------------------------

def write_star_schema(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Write both dimensions and the fact as full refreshes; the fact is built from the stored
    dimensions, so all three tables agree. Returns the stored tables."""
    L = layers(spark, data_dir, AS_OF_YEAR)
    products = tables.full_refresh(L.dim_product, f"{root}/dim_product")
    outlets = tables.full_refresh(L.dim_outlet, f"{root}/dim_outlet")
    fact = tables.full_refresh(models.fact_listings(L.staged, products, outlets), f"{root}/fact_sales")
    return {"dim_product": products, "dim_outlet": outlets, "fact_sales": fact}


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension as a full refresh and return the stored table."""
    root = work_dir(spark, "dim_product")
    return tables.full_refresh(layers(spark, data_dir, AS_OF_YEAR).dim_product, f"{root}/dim_product")


def dim_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store dimension as a full refresh and return the stored table."""
    root = work_dir(spark, "dim_outlet")
    return tables.full_refresh(layers(spark, data_dir, AS_OF_YEAR).dim_outlet, f"{root}/dim_outlet")


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dimensions and the fact (full refresh of all three); return the stored fact."""
    return write_star_schema(spark, data_dir, work_dir(spark, "fact_listings"))["fact_sales"]


# ---- publishing, reports and the nightly run --------------------------------------------------

def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging and the marts from the clean rows; one row per published relation."""
    return refresh.publish_layers(spark, layers(spark, data_dir, AS_OF_YEAR).clean,
                                  lasting_dir(spark, "marts"), as_of_year=AS_OF_YEAR)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then compute and store all sixteen reports from that snapshot."""
    publish_layers(spark, data_dir)
    return refresh.dashboard_refresh(spark, lasting_dir(spark, "marts"), lasting_dir(spark, "reports"))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_dir(spark, "nightly")
    return refresh.nightly_refresh(spark, src.read_listings(spark, data_dir),
                                   src.read_rule_catalog(spark, data_dir), root, AS_OF_YEAR)


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploratory profile of R, stored as one table per section; returns the section index."""
    root = work_dir(spark, "eda_profile_report")
    raw = src.raw_listings(spark, data_dir).select(*schema.DATA_COLUMNS)
    sections = profiling.profile_report(raw)
    rows = []
    for name, df in sections.items():
        stored = tables.full_refresh(df, f"{root}/{name}")
        rows.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                    .select(F.lit(name).alias("section"), "rows",
                            F.lit(tables.current_version(spark, f"{root}/{name}") + "/rows").alias("path")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---- relational database load and scan -------------------------------------------------------

def _derby_url(spark: SparkSession, name: str) -> str:
    # An in-memory database inside this application's own JVM: no server, no port.
    return f"jdbc:derby:memory:{work_dir(spark, name).rsplit('/', 1)[-1]};create=true"


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def database_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load C into a database table in batches of 2,000 rows; read it back."""
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    url = _derby_url(spark, "database_bulk_load")
    loaded = jdbc.bulk_load(clean, url, "CLEAN_SALES", properties=DERBY)
    return _typed(loaded)


def database_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded table back in parallel slices of the opening year (NULLs included)."""
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    url = _derby_url(spark, "database_scan")
    jdbc.bulk_load(clean, url, "CLEAN_SALES", properties=DERBY)
    return _typed(jdbc.scan(spark, url, "CLEAN_SALES", slice_column="outlet_establishment_year",
                            slices=8, properties=DERBY))


def _typed(df: DataFrame) -> DataFrame:
    by_upper = {c.upper(): c for c in df.columns}
    return df.select(*[F.col(by_upper[f.name.upper()]).cast(f.dataType).alias(f.name)
                       for f in schema.RAW.fields])


# ---- the change feed --------------------------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _feed(data_dir: str) -> str:
    """The change feed as a stream's source: one file, or a folder of files as Spark writes tables."""
    return src.table_path(data_dir, "listing_changes")


def _ingest_feed(spark: SparkSession, data_dir: str, name: str) -> str:
    """Run the ingest stream over everything available in the feed."""
    root = work_dir(spark, name)
    _run(change_feed.start_ingest(spark, _feed(data_dir), f"{root}/tables", f"{root}/ckpt_ingest"))
    return root


def change_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _ingest_feed(spark, data_dir, "change_stream_ingest")
    return change_feed.read_change_table(spark, f"{root}/tables")


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _ingest_feed(spark, data_dir, "change_quarantine")
    return change_feed.read_quarantine(spark, f"{root}/tables")


def outlet_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _ingest_feed(spark, data_dir, "outlet_change_windows")
    out = f"{root}/windows"
    _run(change_feed.start_windows(spark, f"{root}/tables", out, f"{root}/ckpt_windows"))
    change_feed.close_open_windows(spark, f"{root}/tables", out)
    return change_feed.read_windows(spark, out)


def listing_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the stored state and return the live pairs."""
    root = work_dir(spark, "listing_state_upsert")
    change_feed.init_state(layers(spark, data_dir, AS_OF_YEAR).fact, f"{root}/state")
    _run(change_feed.start_state(spark, _feed(data_dir), f"{root}/state", f"{root}/ckpt_state"))
    return change_feed.read_state(spark, f"{root}/state")


def _merge_feed(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Store the marts, stream the changes into a state of their own, then publish the changed pairs beside the fact."""
    marts = write_star_schema(spark, data_dir, root)
    change_feed.init_state(marts["fact_sales"].limit(0), f"{root}/state")
    _run(change_feed.start_state(spark, _feed(data_dir), f"{root}/state", f"{root}/ckpt_state"))
    changed = change_feed.stored_state(spark, f"{root}/state", changed_only=True)
    merge_changed_pairs(spark, changed, f"{root}/fact_sales", marts["dim_product"], marts["dim_outlet"])
    return marts


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing fact after all changes of the feed."""
    root = work_dir(spark, "fact_incremental_merge")
    _merge_feed(spark, data_dir, root)
    return read_merged_fact(spark, f"{root}/fact_sales")


def potential_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how new listings, delistings, prices and shelf shares in the feed moved revenue potential."""
    root = work_dir(spark, "potential_change_breakdown")
    marts = _merge_feed(spark, data_dir, root)
    return potential.change_breakdown(marts["fact_sales"], read_merged_fact(spark, f"{root}/fact_sales"), marts["dim_product"])


def _price_history(spark: SparkSession, data_dir: str, root: str, fact: DataFrame) -> DataFrame:
    valid = changes.valid_changes(src.read_listing_changes(spark, data_dir))
    return tables.full_refresh(changes.price_history(fact, valid), f"{root}/price_history")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every listing's price and shelf share over time as validity periods."""
    return _price_history(spark, data_dir, lasting_dir(spark, "history"), layers(spark, data_dir, AS_OF_YEAR).fact)


def daily_potential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live listings and revenue potential per day and price tier."""
    root = work_dir(spark, "daily_potential_trend")
    marts = write_star_schema(spark, data_dir, root)
    history = _price_history(spark, data_dir, root, marts["fact_sales"])
    valid = changes.valid_changes(src.read_listing_changes(spark, data_dir))
    return changes.potential_trend(history, valid, marts["dim_product"], marts["dim_outlet"])


PAIR = ["item_id", "outlet_id"]


def merge_changed_pairs(spark: SparkSession, changed: DataFrame, fact_path: str, products: DataFrame,
                        outlets: DataFrame) -> None:
    """Publish the new row of every changed pair, or that it is deleted. `changed`: their stored state.

    The base files stay as they are. The changes become visible at once with their version's
    marker; a merge that stops before that leaves the last version in force.
    """
    base = tables.read_current(spark, fact_path)
    rows = changes.merge_fact(changed.where(~F.col("deleted")).drop("deleted"), base, products, outlets)
    pairs = changed.select(*PAIR).join(rows, PAIR, "left").withColumn("deleted", F.col("fact_key").isNull())
    tables.publish_version(spark, f"{fact_path}/changes", {"pairs": pairs})


def read_merged_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact: base rows without changed pairs, and the changed pairs that are still listed."""
    base = tables.read_current(spark, fact_path)
    version = tables.current_version(spark, f"{fact_path}/changes")
    if version is None:
        return base
    pairs = spark.read.parquet(f"{version}/pairs")
    return base.join(pairs.select(*PAIR), PAIR, "left_anti").select(base.columns).unionByName(
        pairs.where(~F.col("deleted")).select(base.columns))


# ---- estimates ---------------------------------------------------------------------------------

def approx_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    L = layers(spark, data_dir, AS_OF_YEAR)
    return approx.approx_executive_kpis(L.fact, L.dim_product)


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(src.raw_listings(spark, data_dir), "item_identifier")


def approx_catalog_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.catalog_breadth(src.raw_listings(spark, data_dir))


# ---- models ------------------------------------------------------------------------------------

def outlet_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.outlet_segmentation(layers(spark, data_dir, AS_OF_YEAR).fact)


def sales_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "sales_model")
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    _, report = learning.train_sales_model(clean, src.read_listing_files(spark, data_dir),
                                           f"{root}/model")
    return report


def sales_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml import PipelineModel
    root = work_dir(spark, "sales_forecast")
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    learning.train_sales_model(clean, src.read_listing_files(spark, data_dir), f"{root}/model")
    return learning.score_sales(PipelineModel.load(f"{root}/model"), clean)


def outlet_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.outlet_size_model(src.raw_listings(spark, data_dir))


def model_test_suite_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audited listings after a passing gate and test what other sessions then read.

    No rows if the gate fails; what was published before stays.
    """
    audited = src.read_listings(spark, data_dir, "listings_audited")
    results = refresh.nightly_refresh(spark, audited, src.read_rule_catalog(spark, data_dir),
                                      lasting_dir(spark, "audited"), AS_OF_YEAR, "storeshelf_audited")
    return results.where("rule_id IS NOT NULL").select(
        "rule_id", F.col("table_name").alias("model_name"), "column_name", F.col("rule").alias("test_name"),
        "failures", "passed")
