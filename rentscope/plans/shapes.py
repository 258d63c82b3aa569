"""Jobs over the GeoJSON postcode, area and district layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import geocode, shapes
from rentscope.operators.markets import KEY, LONG_AVG, SHORT_AVG
from rentscope.plans import inputs
from rentscope.plans.markets import market_coverage
from rentscope.sources import geojson
from rentscope.sources.stage import write_stage
from rentscope.sources.workspace import table_location


def read_geojson_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per feature of every readable document; unreadable documents
    are written to a side report table by doc_id."""
    docs = inputs.geo_documents(spark, source_dir)
    write_stage(geojson.unreadable_documents(docs), table_location(spark, source_dir, "geojson_unreadable"))
    return geojson.features_from_documents(docs)


def postcode_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'pc6' features as (postcode, pc4, polygons)."""
    feats = geojson.features_from_documents(inputs.geo_documents(spark, source_dir)).where(F.col("layer") == "pc6")
    return feats.select(
        F.col("properties")["postcode"].alias("postcode"),
        F.col("properties")["pc4"].alias("pc4"),
        shapes.polygons_of(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    ).where(F.col("polygons").isNotNull())


def geojson_postcode_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-weighted centre and area (square degrees) of every postcode shape."""
    polys = postcode_shapes(spark, source_dir).select("postcode", F.explode("polygons").alias("polygon"))
    terms = polys.select("postcode", shapes.polygon_area_and_moments(F.col("polygon")).alias("m"))
    sums = terms.groupBy("postcode").agg(
        F.sum("m.area").alias("area_deg2"), F.sum("m.sx").alias("sx"), F.sum("m.sy").alias("sy"),
        F.count(F.lit(1)).cast("int").alias("n_polygons"),
    )
    return sums.select(
        "postcode",
        (F.col("sy") / F.col("area_deg2")).alias("latitude"),
        (F.col("sx") / F.col("area_deg2")).alias("longitude"),
        "area_deg2",
        "n_polygons",
    )


def postcode_polygon_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postcode shape containing each distinct listing point."""
    pts = geocode.distinct_points(inputs.listings(spark, source_dir))
    located = shapes.locate_points(pts, "_lon", "_lat", postcode_shapes(spark, source_dir), ["postcode", "pc4"])
    return located.select("latitude", "longitude", "postcode", "pc4")


def gazetteer_shape_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every gazetteer centre lies inside its own postcode's shape,
    and which shape contains it."""
    centres = inputs.centres(spark, source_dir).select("postcode", "latitude", "longitude")
    shp = postcode_shapes(spark, source_dir)
    own = shp.groupBy("postcode").agg(F.flatten(F.collect_list("polygons")).alias("own"))
    located = shapes.locate_points(
        centres, "longitude", "latitude",
        shp.withColumnRenamed("postcode", "containing_postcode"), ["containing_postcode"],
    )
    both = located.withColumn("has_centre", F.lit(True)).join(
        own.withColumn("has_shape", F.lit(True)), "postcode", "full_outer"
    )
    inside = F.when(
        F.col("has_centre") & F.col("has_shape"),
        shapes.in_any_polygon(F.col("own"), F.col("longitude"), F.col("latitude")),
    )
    return both.select(
        "postcode",
        F.coalesce("has_centre", F.lit(False)).alias("has_centre"),
        F.coalesce("has_shape", F.lit(False)).alias("has_shape"),
        inside.alias("centre_inside"),
        "containing_postcode",
    )


def district_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'district' features as (district, polygons)."""
    feats = geojson.features_from_documents(inputs.geo_documents(spark, source_dir)).where(
        F.col("layer") == "district")
    return feats.select(
        F.col("properties")["district"].alias("district"),
        shapes.polygons_of(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    ).where(F.col("polygons").isNotNull())


def district_placement_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per short-stay listing row: the district whose GeoJSON shape contains
    its point, the gazetteer district of its repaired postcode, and whether
    they agree (NULL when either is unknown). Rows are matched against the
    district shapes directly through a broadcast grid, so no listing is
    shuffled."""
    from rentscope.operators import geocode as geo

    rows = geo.repair_zipcodes(inputs.listings(spark, source_dir), inputs.centres(spark, source_dir))
    located = shapes.locate_points(
        rows, "_lon", "_lat", district_shapes(spark, source_dir).withColumnRenamed("district", "shape_district"),
        ["shape_district"],
    )
    gazetteer = inputs.centres(spark, source_dir).select(
        F.col("postcode").alias("zipcode"), F.col("district").alias("postcode_district"))
    both = located.join(gazetteer, "zipcode", "left")
    agrees = F.when(F.col("shape_district").isNotNull() & F.col("postcode_district").isNotNull(),
                    F.col("shape_district") == F.col("postcode_district"))
    return both.select("id", "zipcode", "latitude", "longitude", "shape_district", "postcode_district",
                       agrees.alias("agrees"))


def advert_district_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per long-term advert row: the district whose GeoJSON shape contains
    its own coordinates, the gazetteer district of its postcode as written,
    and whether they agree (NULL when either is unknown)."""
    from rentscope.functions.ids import first_element

    adverts = inputs.adverts(spark, source_dir).select(
        first_element("_id").alias("_id"), "postalCode", "latitude", "longitude")
    located = shapes.locate_points(
        adverts, "longitude", "latitude",
        district_shapes(spark, source_dir).withColumnRenamed("district", "shape_district"), ["shape_district"],
    )
    gazetteer = inputs.centres(spark, source_dir).select(
        F.col("postcode").alias("postalCode"), F.col("district").alias("postcode_district"))
    both = located.join(gazetteer, "postalCode", "left")
    agrees = F.when(F.col("shape_district").isNotNull() & F.col("postcode_district").isNotNull(),
                    F.col("shape_district") == F.col("postcode_district"))
    return both.select("_id", "postalCode", "latitude", "longitude", "shape_district", "postcode_district",
                       agrees.alias("agrees"))


def market_map_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market comparison as a map layer: every postcode shape as a GeoJSON
    feature that carries both markets' average incomes beside its own properties.
    The layer is written as GeoJSON files too, for map tools to open."""
    texts = geojson.feature_texts(inputs.geo_documents(spark, source_dir)).where(F.col("layer") == "pc6")
    texts = texts.withColumn("postcode", F.from_json("properties", "map<string,string>")["postcode"])
    markets = market_coverage(spark, source_dir).withColumnRenamed(KEY, "postcode")
    placed = texts.join(markets, "postcode", "left").withColumn("coverage", F.coalesce("coverage", F.lit("none")))
    # Both are JSON objects; the second is never empty.
    own = F.regexp_replace(F.coalesce("properties", F.lit("{}")), r"\}\z", "")
    added = F.to_json(F.struct(LONG_AVG, SHORT_AVG, "coverage"), {"ignoreNullFields": "false"})
    properties = F.concat(own, F.when(own != "{", ",").otherwise(""), F.substring(added, 2, 1 << 30))
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce("geometry", F.lit("null")),
                       F.lit(',"properties":'), properties, F.lit("}"))
    layer = write_stage(
        placed.select("doc_id", "feature_index", "postcode", LONG_AVG, SHORT_AVG, "coverage", feature.alias("feature")),
        table_location(spark, source_dir, "market_map_layer"))
    geojson.write_features(layer, "feature", table_location(spark, source_dir, "market_map_layer_geojson"))
    return layer
