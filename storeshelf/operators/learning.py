"""Models over the catalogue: store segments, a sales model, and a store-size model.

Features are computed with Spark aggregations; models are Spark ML
estimators, so training and scoring run distributed over the listing rows.
Store-level tables have one row per store and stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.session import checkpoint_dir

SEGMENT_FEATURES = ["mean_mrp", "breadth", "potential", "mean_shelf"]


# ---- store segmentation ---------------------------------------------------------------------

def store_features(fact: DataFrame) -> DataFrame:
    """Per store: mean price, distinct products, total potential, mean shelf share (standardised).

    Stores with any NULL feature are left out. Each feature is scaled to mean 0
    and population deviation 1 over stores; a constant feature becomes 0.
    """
    raw = (fact.groupBy("outlet_id")
           .agg(F.avg(F.col("item_mrp").cast("double")).alias("mean_mrp"),
                F.count_distinct("item_id").cast("double").alias("breadth"),
                F.sum("weighted_revenue_potential").cast("double").alias("potential"),
                F.avg(F.col("item_shelf_fraction").cast("double")).alias("mean_shelf"))
           .dropna(subset=SEGMENT_FEATURES))
    stats = raw.agg(*[x for c in SEGMENT_FEATURES
                      for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    scaled = raw.crossJoin(F.broadcast(stats)).select(
        "outlet_id", *[F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
                       .otherwise(F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])
    return scaled


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre per point (ties to the lower cluster number) and the distance to it.

    The centres (at most k) stand in the plan as numbers, so a round is one projection.
    """
    nearest = F.array_min(F.array(*[
        F.struct(sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(SEGMENT_FEATURES, centre)).alias("d2"),
                 F.lit(i).alias("cluster")) for i, centre in enumerate(centres)]))
    return (points.withColumn("b", nearest)
            .select("outlet_id", *SEGMENT_FEATURES, F.col("b.cluster").alias("cluster"),
                    F.sqrt("b.d2").alias("distance")))


def outlet_segmentation(fact: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Six store segments by k-means on standardised store features, iterated to a stable partition.

    Spark ML's k-means gives the starting centres; rounds of reassigning every
    store to its nearest centre and taking member means follow until no store
    moves, so every store ends in the cluster whose centre is nearest. The
    number of clusters is limited by the distinct points.
    """
    spark = fact.sparkSession
    checkpoint_dir(spark)
    points = store_features(fact).checkpoint()
    distinct = points.select(*SEGMENT_FEATURES).distinct().limit(k).count()
    if distinct == 0:
        return spark.createDataFrame([], "outlet_id string, cluster int, distance double")
    centres = [[0.0] * len(SEGMENT_FEATURES)]
    if distinct > 1:
        vectors = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(points)
        centres = [list(map(float, c)) for c in KMeans(k=distinct, seed=seed, maxIter=30).fit(vectors).clusterCenters()]
    last = None
    while True:
        assigned = _assign(points, centres)
        found = sorted(assigned.groupBy("cluster").agg(
            *[F.avg(c).alias(c) for c in SEGMENT_FEATURES], F.min("outlet_id").alias("first"),
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("outlet_id")).alias("members")).collect(),
            key=lambda r: r.cluster)
        partition = [(r.cluster, r.n, r.members) for r in found]
        if partition == last:
            break
        last = partition
        centres = [[r[c] for c in SEGMENT_FEATURES] for r in found]
        if len(found) < distinct:
            # A cluster lost all its members: the store farthest from its centre starts a new one.
            far = assigned.orderBy(F.col("distance").desc(), "outlet_id").first()
            centres.append([far[c] for c in SEGMENT_FEATURES])
            last = None
    # Number the clusters in order of their smallest member.
    names = {r.cluster: i for i, r in enumerate(sorted(found, key=lambda r: r.first))}
    number = F.element_at(F.array(*[F.lit(names.get(i, -1)) for i in range(len(centres))]), F.col("cluster") + 1)
    return assigned.select("outlet_id", number.cast("int").alias("cluster"), "distance")


# ---- sales model ----------------------------------------------------------------------------

SALES_GROUPS = ["outlet_type", "outlet_location_type", "outlet_size"]
TEST_FROM = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _sales_features(df: DataFrame) -> DataFrame:
    out = df.withColumn("mrp_f", F.coalesce(F.col("item_mrp").cast("double"), F.lit(0.0)))
    out = out.withColumn("vis_mrp_f", F.col("mrp_f") * F.coalesce(F.col("item_visibility"), F.lit(0.0)))
    for c in SALES_GROUPS:
        out = out.withColumn(f"{c}_s", F.coalesce(F.col(c), F.lit("<missing>")))
    return out


def sales_pipeline() -> Pipeline:
    """Linear model of sales on price scaled by store labels.

    Sales move with price at a rate that depends mostly on the store format, so
    the features are the price interacted with one-hot store type, city tier
    and size, plus those one-hot labels themselves and price times shelf share.
    Unseen labels fall into a shared extra slot.
    """
    stages = []
    inter = []
    for c in SALES_GROUPS:
        stages.append(StringIndexer(inputCol=f"{c}_s", outputCol=f"{c}_i", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_i", outputCol=f"{c}_v", dropLast=False,
                                    handleInvalid="keep"))
        stages.append(Interaction(inputCols=[f"{c}_v", "mrp_f"], outputCol=f"{c}_x"))
        inter += [f"{c}_v", f"{c}_x"]
    stages.append(VectorAssembler(inputCols=inter + ["mrp_f", "vis_mrp_f"], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="item_outlet_sales",
                                   regParam=0.01, elasticNetParam=0.0))
    return Pipeline(stages=stages)


def split_by_delivery(clean: DataFrame, manifest: DataFrame, test_from: dt.datetime = TEST_FROM):
    """(train, test) labelled rows: test rows come from files received on or after `test_from`."""
    received = manifest.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    labelled = (clean.where(F.col("item_outlet_sales").isNotNull())
                .join(received, clean["source_file"] == received["file_name"], "left"))
    is_test = F.coalesce(F.col("received_at") >= F.lit(test_from), F.lit(False))
    return labelled.where(~is_test), labelled.where(is_test)


def type_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per test row, the training mean of its outlet_type (overall mean for unseen types)."""
    means = train.groupBy("outlet_type").agg(F.avg("item_outlet_sales").alias("type_mean"))
    overall = train.agg(F.avg("item_outlet_sales").alias("overall"))
    return (test.join(means, test["outlet_type"].eqNullSafe(means["outlet_type"]), "left")
            .drop(means["outlet_type"]).crossJoin(F.broadcast(overall))
            .withColumn("baseline", F.coalesce(F.col("type_mean"), F.col("overall"))))


def train_sales_model(clean: DataFrame, manifest: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the sales model on training rows and report held-out error against the baseline.

    Returns (model, one-row report with n_train, n_test, rmse, baseline_rmse, r2).
    The model is stored at `model_path` when given.
    """
    train, test = split_by_delivery(clean, manifest)
    train_f = _sales_features(train).persist()
    model = sales_pipeline().fit(train_f)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_sales_features(type_mean_baseline(train, test)))
    err = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("prediction") - F.col("item_outlet_sales")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - F.col("item_outlet_sales")) ** 2)).alias("baseline_rmse"),
        F.var_pop("item_outlet_sales").alias("var"))
    n_train = train_f.agg(F.count(F.lit(1)).alias("n_train"))
    report = n_train.crossJoin(err).select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "rmse", "baseline_rmse",
        (F.lit(1.0) - F.try_divide(F.col("rmse") ** 2, F.col("var"))).alias("r2"))
    return model, report


def score_sales(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Predicted sales (finite, at least 0) for every row without a sales figure."""
    todo = _sales_features(clean.where(F.col("item_outlet_sales").isNull()))
    pred = model.transform(todo)
    p = F.col("prediction")
    safe = F.when(F.isnan(p) | p.isNull(), F.lit(0.0)).otherwise(F.greatest(p, F.lit(0.0)))
    return pred.select("item_identifier", "outlet_identifier", "source_file",
                       safe.alias("predicted_sales"))


# ---- store size model -----------------------------------------------------------------------

SIZES = ["Small", "Medium", "High"]


def store_size_table(raw: DataFrame) -> DataFrame:
    """One row per store: its known size (NULL when not reported or inconsistent) and features."""
    return (raw.where(F.col("outlet_identifier").isNotNull())
            .groupBy("outlet_identifier")
            .agg(F.min("outlet_size").alias("lo"), F.max("outlet_size").alias("hi"),
                 F.count("outlet_size").alias("n_sizes"),
                 F.min("outlet_type").alias("outlet_type"),
                 F.min("outlet_location_type").alias("outlet_tier"),
                 F.min("outlet_establishment_year").cast("double").alias("year"),
                 F.count(F.lit(1)).cast("double").alias("rows"),
                 F.count_distinct("item_identifier").cast("double").alias("breadth"),
                 F.avg("item_mrp").alias("mean_mrp"), F.avg("item_visibility").alias("mean_vis"))
            .withColumn("size", F.when((F.col("n_sizes") > 0) & (F.col("lo") == F.col("hi")),
                                       F.col("lo"))))


def _size_pipeline(seed: int = 5) -> Pipeline:
    idx_t = StringIndexer(inputCol="type_s", outputCol="type_i", handleInvalid="keep")
    idx_c = StringIndexer(inputCol="tier_s", outputCol="tier_i", handleInvalid="keep")
    label = StringIndexer(inputCol="size", outputCol="label", stringOrderType="alphabetAsc")
    asm = VectorAssembler(inputCols=["type_i", "tier_i", "year_f", "rows_f", "breadth_f",
                                     "mrp_f", "vis_f"], outputCol="features")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                maxDepth=6, maxBins=64, seed=seed)
    return Pipeline(stages=[idx_t, idx_c, label, asm, rf])


def _size_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*", F.coalesce(F.col("outlet_type"), F.lit("<missing>")).alias("type_s"),
        F.coalesce(F.col("outlet_tier"), F.lit("<missing>")).alias("tier_s"),
        F.coalesce(F.col("year"), F.lit(-1.0)).alias("year_f"),
        F.coalesce(F.col("rows"), F.lit(0.0)).alias("rows_f"),
        F.coalesce(F.col("breadth"), F.lit(0.0)).alias("breadth_f"),
        F.coalesce(F.col("mean_mrp"), F.lit(-1.0)).alias("mrp_f"),
        F.coalesce(F.col("mean_vis"), F.lit(-1.0)).alias("vis_f"))


def _mode_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    counts = train.groupBy("outlet_type", "size").count()
    per_type = counts.groupBy("outlet_type").agg(
        F.min(F.struct(-F.col("count"), F.col("size")))["size"].alias("type_mode"))
    overall = (train.groupBy("size").count()
               .agg(F.min(F.struct(-F.col("count"), F.col("size")))["size"].alias("overall_mode")))
    return (test.join(per_type, test["outlet_type"].eqNullSafe(per_type["outlet_type"]), "left")
            .drop(per_type["outlet_type"]).crossJoin(F.broadcast(overall))
            .withColumn("base", F.coalesce(F.col("type_mode"), F.col("overall_mode"))))


def outlet_size_model(raw: DataFrame) -> DataFrame:
    """Predict the size of stores that never reported one; report the held-out check.

    The check trains on known-size stores whose identifier ends in an even
    digit and tests on those ending in an odd digit, against the per-type mode.
    """
    stores = _size_features(store_size_table(raw)).persist()
    known = stores.where(F.col("size").isNotNull())
    last = F.substring(F.col("outlet_identifier"), -1, 1)
    train = known.where(last.isin("0", "2", "4", "6", "8"))
    test = known.where(last.isin("1", "3", "5", "7", "9"))
    check_model = _size_pipeline().fit(train)
    labels = check_model.stages[2].labelsArray[0]
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]),
                            (F.col("prediction") + 1).cast("int"))
    checked = _mode_baseline(train, check_model.transform(test).withColumn("pred", label_of))
    acc = checked.agg(F.avg((F.col("pred") == F.col("size")).cast("double")).alias("holdout_accuracy"),
                      F.avg((F.col("base") == F.col("size")).cast("double")).alias("baseline_accuracy"))
    final_model = _size_pipeline().fit(known)
    labels_f = final_model.stages[2].labelsArray[0]
    unknown = stores.where(F.col("n_sizes") == 0)
    pred = final_model.transform(unknown).withColumn(
        "predicted_size", F.element_at(F.array(*[F.lit(x) for x in labels_f]),
                                       (F.col("prediction") + 1).cast("int")))
    return pred.select("outlet_identifier", "predicted_size").crossJoin(F.broadcast(acc)).select(
        "outlet_identifier", "predicted_size", F.col("holdout_accuracy").cast("double"),
        F.col("baseline_accuracy").cast("double"))

