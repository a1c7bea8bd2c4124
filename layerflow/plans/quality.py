"""Record quality: coordinates, contacts, city spellings, duplicates, geography, type prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.geo import coordinate_status, haversine_km, parse_decimal
from layerflow.functions.json_text import read_records
from layerflow.functions.text import WHITESPACE_CLASS, ascii_digits, normalize_name, strip_space, website_host
from layerflow.operators.classifier import train_naive_bayes
from layerflow.operators.components import connected_components
from layerflow.operators.nearest import nearest_neighbours
from layerflow.plans.gold import summary
from layerflow.plans.silver import rebuild_from_history
from layerflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import RECORD_ORDER, latest_raw_files


def coordinates(df: DataFrame) -> DataFrame:
    """Parsed coordinates and their status for each record."""
    return df.select("id", parse_decimal("longitude").alias("longitude_value"),
                     parse_decimal("latitude").alias("latitude_value"),
                     coordinate_status("longitude", "latitude").alias("status"))


def coordinate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored record's coordinates: missing, unparsable, out of range or ok."""
    return coordinates(read_input(spark, source_dir, "directory_state"))


def usable_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest record per id with usable coordinates: id, lat, lon."""
    recs = rebuild_from_history(spark, source_dir)
    return (recs.select("id", coordinate_status("longitude", "latitude").alias("status"),
                        parse_decimal("latitude").alias("lat"), parse_decimal("longitude").alias("lon"))
                .filter(F.col("status") == "ok").drop("status"))


def contact_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each latest record's phone as digits (valid when 10) and website as a lower-case host."""
    recs = rebuild_from_history(spark, source_dir)
    digits = ascii_digits("phone")
    return recs.select("id", digits.alias("phone_digits"),
                       F.coalesce(F.length(digits) == 10, F.lit(False)).alias("phone_valid"),
                       website_host("website_url").alias("website_host"))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings that differ only by letter case or white space."""
    state = read_input(spark, source_dir, "directory_state").filter(F.col("city").isNotNull())
    return (state.groupBy(normalize_name("city").alias("normal_form"))
                 .agg(F.array_sort(F.collect_set("city")).alias("variants"), F.count(F.lit(1)).alias("n_rows"))
                 .filter(F.size("variants") >= 2))


def geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct breweries per one-degree cell of latitude and longitude."""
    pos = usable_positions(spark, source_dir)
    return (pos.groupBy(F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
               .agg(F.count_distinct("id").alias("breweries")))


def nearest_brewery(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every brewery with usable coordinates, the closest other one and the distance in km."""
    return nearest_neighbours(usable_positions(spark, source_dir))


def match_keys(recs: DataFrame) -> DataFrame:
    """(id, key) links: name+postal key when both are non-empty, phone key when it has 10 digits."""
    name_key = F.regexp_replace(F.lower("name"), "[^\\p{L}\\p{N}]", "")
    postal_key = F.substring(F.regexp_replace("postal_code", WHITESPACE_CLASS, ""), 1, 5)
    phone_key = ascii_digits("phone")
    by_name = (recs.select("id", name_key.alias("n"), postal_key.alias("p"))
                   .filter((F.col("n") != "") & (F.col("p") != ""))
                   .select("id", F.concat_ws("\u0000", F.lit("np"), "n", "p").alias("key")))
    by_phone = (recs.select("id", phone_key.alias("ph")).filter(F.length("ph") == 10)
                    .select("id", F.concat_ws("\u0000", F.lit("ph"), "ph").alias("key")))
    return by_name.unionByName(by_phone)


def duplicate_record_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest records describing the same brewery under different ids, as clusters."""
    labels = connected_components(match_keys(rebuild_from_history(spark, source_dir)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
                  .select("id", F.col("label").alias("cluster_id"), "cluster_size"))


def repaired_positions(records: DataFrame) -> DataFrame:
    """``id, latitude, longitude, origin``: each record's position as given, with its numbers exchanged, or its city's.

    Of two possible positions, the one nearer to the city's centre is taken.
    """
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    rows = records.select("id", strip_space(F.col("city")).alias("city"), strip_space(F.col("state_province")).alias("state"),
                          F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(lat.alias("lat"), lon.alias("lon"))).alias("given"),
                          F.when(lon.between(-90, 90) & lat.between(-180, 180), F.struct(lon.alias("lat"), lat.alias("lon")))
                           .alias("exchanged"))
    centres = (rows.filter((F.col("city") != "") & (F.col("state") != "") & F.col("given").isNotNull())
                   .groupBy("city", "state").agg(F.struct(F.median("given.lat").alias("lat"), F.median("given.lon").alias("lon")).alias("centre")))

    def distance(position):
        return haversine_km(f"{position}.lat", f"{position}.lon", "centre.lat", "centre.lon")

    nearer = F.coalesce(distance("exchanged") < distance("given"), F.lit(False))
    origin = (F.when(F.col("exchanged").isNotNull() & (F.col("given").isNull() | nearer), "exchanged")
               .when(F.col("given").isNotNull(), "given").when(F.col("centre").isNotNull(), "city").otherwise("none"))
    chosen = F.when(F.col("origin") == "exchanged", F.col("exchanged")).otherwise(F.coalesce("given", "centre"))
    return (rows.join(centres, ["city", "state"], "left").withColumn("origin", origin).withColumn("position", chosen)
                .select("id", F.col("position.lat").alias("latitude"), F.col("position.lon").alias("longitude"), "origin"))


def coordinate_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """A usable map position for every brewery of the raw history that can have one."""
    return repaired_positions(rebuild_from_history(spark, source_dir))


def master_records(files: DataFrame) -> DataFrame:
    """One record for all ids that describe the same brewery: that of the latest file, under the smallest id.

    ``files`` holds each id's latest raw file; ``merged_ids`` lists the ids in order.
    """
    records = read_records(files, "value", RECORD_SCHEMA, [])
    labels = connected_components(match_keys(records)).select("id", "label")
    grouped = files.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    merged = grouped.groupBy("label").agg(F.array_sort(F.collect_set("id")).alias("merged_ids"),
                                          F.max(F.struct(*RECORD_ORDER))["value"].alias("value"))
    return (read_records(merged, "value", RECORD_SCHEMA, ["merged_ids"]).withColumn("id", F.col("merged_ids")[0])
            .select("id", "merged_ids", *[c for c in RECORD_COLUMNS if c != "id"]))


def master_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The directory with one record per brewery, stored with a table from ids to master ids and a summary."""
    files = latest_raw_files(read_input(spark, source_dir, "raw_lines")).checkpoint()
    folder = new_work_dir(spark, "master")
    master_records(files).write.parquet(f"{folder}/records")
    master = spark.read.parquet(f"{folder}/records")
    master.select(F.explode("merged_ids").alias("id"), F.col("id").alias("master_id")).write.parquet(f"{folder}/master_ids")
    summary(master).write.parquet(f"{folder}/summary")
    return master


TRAIN_SUFFIX = "[0-9a-b]"
EVAL_SUFFIX = "[c-f]"


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, text, label`` of each record with a type, stored, as training and evaluation read them many times."""
    path = f"{new_work_dir(spark, 'labelled')}/names"
    recs = rebuild_from_history(spark, source_dir)
    (recs.filter(F.col("brewery_type").rlike("\\A[a-z]+\\z"))
         .select("id", F.col("name").alias("text"), F.col("brewery_type").alias("label")).write.parquet(path))
    return spark.read.parquet(path)


def type_classifier(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict each held-out record's type from its name with a model trained on the others.

    Ids ending in 0-b train and ids ending in c-f are evaluated.  The trained
    model and its label counts are stored under ``model_path`` (a new folder in
    the shared working folder by default).
    """
    return predicted_types(_labelled(spark, source_dir), model_path or new_work_dir(spark, "type-model"))


def predicted_types(data: DataFrame, model_path: str) -> DataFrame:
    """``id, actual, predicted`` of the held-out records among ``id, text, label``; stores the model."""
    train = data.filter(F.col("id").rlike(TRAIN_SUFFIX + "\\z"))
    held_out = data.filter(F.col("id").rlike(EVAL_SUFFIX + "\\z"))
    model = train_naive_bayes(train.withColumn("text", F.coalesce("text", F.lit(""))))
    model.save(model_path)
    pred = model.predict(held_out.withColumn("text", F.coalesce("text", F.lit(""))))
    return held_out.select("id", F.col("label").alias("actual")).join(pred, "id")


def classifier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row on the type classifier: its accuracy, and that of always predicting the most frequent label.

    ``law_met`` says whether it is better by 0.05, which is told from 500 evaluated records on.
    """
    data = _labelled(spark, source_dir)
    labels = data.filter(F.col("id").rlike(TRAIN_SUFFIX + "\\z")).groupBy("label").count().checkpoint()
    majority = labels.orderBy(F.desc("count"), "label").select(F.col("label").alias("majority_label")).limit(1)
    n_eval = data.filter(F.col("id").rlike(EVAL_SUFFIX + "\\z")).count()
    if n_eval and not labels.isEmpty():
        predictions = predicted_types(data, new_work_dir(spark, "type-model"))
    else:
        predictions = spark.createDataFrame([], "id string, actual string, predicted string")
    n_train = F.coalesce(F.sum("count"), F.lit(0)).alias("n_train")
    top = labels.agg(n_train).join(majority, how="left")
    shares = (predictions.join(majority, how="left")
                         .agg(F.avg((F.col("actual") == F.col("majority_label")).cast("double")).alias("baseline_accuracy"),
                              F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")))
    return top.join(shares).select(
        "n_train", F.lit(n_eval).cast("long").alias("n_eval"), "majority_label", "baseline_accuracy", "accuracy",
        F.when(F.lit(n_eval >= 500), F.col("accuracy") >= F.col("baseline_accuracy") + 0.05).alias("law_met"))
