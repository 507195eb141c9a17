"""Reports on where, when and with which words people photograph.

Every function takes ``(spark, data_dir)`` like those in
:mod:`geotally.plans.queries` and reads the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import java_double, unix_seconds
from geotally.functions.tags import tag_array
from geotally.functions.text import java_trim, split_words
from geotally.operators import geo, locate, places, search, suggest, travel, vocabulary, words
from geotally.operators.keyed import latest_per_key
from geotally.operators.tags import dump_fields
from geotally.plans.queries import K, country_tag_counts, merge_count_shards
from geotally.sources.storage import work_dir, written
from geotally.sources.tables import read_table


def latest_photos(spark: SparkSession, d: str, fields: list[str]) -> DataFrame:
    """Each photo's latest record: ``photo_id`` and the named raw fields only."""
    records = dump_fields(read_table(spark, d, "photo_dump"), ["photo_id", *fields]).where(F.col("photo_id") != "")
    return latest_per_key(records, ["photo_id"], ["arrived_at", "source_file", "line_no"], fields)


def _mapped(photos: DataFrame) -> DataFrame:
    """Photos with parsed coordinates and decoded tags."""
    return photos.withColumns({"lon": java_double("lon"), "lat": java_double("lat"), "tags": tag_array("user_tags"), "user": F.col("user_nsid")})


def photo_places(spark: SparkSession, d: str) -> DataFrame:
    """The places that people photograph, with their size, visitors and most common tag."""
    return places.photo_places(_mapped(latest_photos(spark, d, ["user_nsid", "user_tags", "lon", "lat"])))


def photo_events(spark: SparkSession, d: str) -> DataFrame:
    """Bursts of photos by several users, close in place, time and tags, such as concerts and festivals."""
    photos = _mapped(latest_photos(spark, d, ["user_nsid", "date_taken", "user_tags", "lon", "lat"]))
    return places.photo_events(photos.withColumn("day", F.to_date(travel.taken_at("date_taken"))))


def region_travel_flows(spark: SparkSession, d: str) -> DataFrame:
    """How people move between regions, from the order in which each user's photos were taken."""
    photos = latest_photos(spark, d, ["user_nsid", "date_taken", "lon", "lat"]).where(F.col("user_nsid") != "")
    photos = photos.withColumns({"lon": java_double("lon"), "lat": java_double("lat"), "taken": travel.taken_at("date_taken")}).where("taken IS NOT NULL")
    placed = geo.assign_country(photos, read_table(spark, d, "country_boxes"), how="inner")
    return travel.travel_flows(placed.select(F.col("user_nsid").alias("user"), "taken", "photo_id", "country"))


def _tagged_records(spark: SparkSession, d: str) -> DataFrame:
    """All records with their tags, whether they have coordinates, and their region."""
    records = dump_fields(read_table(spark, d, "photo_dump"), ["photo_id", "user_tags", "lon", "lat"])
    parsed = records.withColumns({"lon": java_double("lon"), "lat": java_double("lat"), "tags": F.coalesce(tag_array("user_tags"), F.array().cast("array<string>"))})
    placed = geo.assign_country(parsed, read_table(spark, d, "country_boxes"), how="left")
    return placed.select("source_file", "line_no", "photo_id", "tags", (F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("geotagged"), "country")


def tag_cooccurrence_by_region(spark: SparkSession, d: str) -> DataFrame:
    """Per region, on how many records any two tags appear together."""
    pairs = vocabulary.item_pairs(_tagged_records(spark, d).where("country IS NOT NULL"), "country", "tags")
    return pairs.select("country", F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), "records")


def locate_photos_by_tags(spark: SparkSession, d: str) -> DataFrame:
    """The likely region of photos without coordinates, learned from the tags of placed ones."""
    records = _tagged_records(spark, d)
    lost = records.where(~F.col("geotagged") & (F.size("tags") > 0)).select("source_file", "line_no", "photo_id", "tags")
    return locate.locate_by_tags(records.where("country IS NOT NULL").select("country", "tags"), lost).drop("tags")


def country_tag_similarity(spark: SparkSession, d: str) -> DataFrame:
    """How alike every two regions are in what people tag."""
    pairs = vocabulary.group_similarity(country_tag_counts(spark, d), "country", "tag")
    return pairs.select(F.col("a").alias("country_a"), F.col("b").alias("country_b"), F.col("shared").alias("shared_tags"), "similarity")


def distinctive_tags_by_country(spark: SparkSession, d: str) -> DataFrame:
    """The 10 tags that set each region apart: much used there and in few other regions."""
    return vocabulary.distinctive_items(country_tag_counts(spark, d), "country", "tag", K, groups="countries")


def keywords_by_file(spark: SparkSession, d: str) -> DataFrame:
    """The 10 words that characterise each corpus file: frequent in it and rare in the others."""
    counts = words.word_count(read_table(spark, d, "corpus_lines"), by=["source_file"])
    return vocabulary.distinctive_items(counts, "source_file", "word", K, groups="files")


def reconcile_stored_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every country and tag whose stored count differs from a fresh count of the dump."""
    stored = merge_count_shards(spark, d).select("country", "tag", F.col("cnt").alias("stored"))
    fresh = country_tag_counts(spark, d).withColumnRenamed("cnt", "recounted")
    both = stored.join(fresh, ["country", "tag"], "full").fillna(0, ["stored", "recounted"]).where("stored != recounted")
    return both.select("country", "tag", "stored", "recounted", (F.col("recounted") - F.col("stored")).alias("difference"))


def _filled(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def _decoded(column: str) -> Column:
    """A URL-encoded text; as it is if an escape is malformed."""
    return F.coalesce(F.try_url_decode(_filled(column)), _filled(column))


def photo_catalog(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """One typed and decoded row per photo, for analysts; also written to ``folder`` if one is named."""
    raw = ["user_nsid", "user_nickname", "date_taken", "date_uploaded", "capture_device", "title", "description", "user_tags", "lon", "lat", "accuracy", "page_url", "license_name", "media_marker"]
    photos = latest_photos(spark, d, raw).withColumns({"_lon": java_double("lon"), "_lat": java_double("lat")})
    both = F.col("_lon").isNotNull() & F.col("_lat").isNotNull()
    placed = geo.assign_country(photos.withColumns({"lon": F.when(both, F.col("_lon")), "lat": F.when(both, F.col("_lat"))}), read_table(spark, d, "country_boxes"), how="left")
    catalog = placed.select(
        "photo_id", _filled("user_nsid").alias("user_nsid"), _decoded("user_nickname").alias("nickname"),
        F.when(travel.taken_at("date_taken").isNotNull(), F.concat("date_taken", F.lit("Z")).try_cast("timestamp")).alias("taken_at"),
        F.timestamp_seconds(unix_seconds("date_uploaded")).alias("uploaded_at"),
        _decoded("capture_device").alias("device"), _decoded("title").alias("title"), _decoded("description").alias("description"),
        F.coalesce(tag_array("user_tags"), F.array().cast("array<string>")).alias("tags"), "lon", "lat", "country",
        F.when(F.col("accuracy").rlike("^[0-9]+$"), F.col("accuracy").try_cast("int")).alias("accuracy"),
        _filled("page_url").alias("page_url"), _filled("license_name").alias("license_name"),
        F.when(F.col("media_marker").isin("0", "1"), F.col("media_marker") == "1").alias("is_video"),
    )
    if folder is None:
        return catalog
    catalog.write.parquet(folder)
    return spark.read.schema(catalog.schema).parquet(folder)


def user_trips(spark: SparkSession, d: str) -> DataFrame:
    """Each user's trips, parted by pauses of more than a day, with the regions passed through."""
    photos = photo_catalog(spark, d).where("user_nsid IS NOT NULL AND taken_at IS NOT NULL")
    trips = travel.user_trips(photos.select(F.col("user_nsid").alias("user"), F.col("taken_at").alias("taken"), "photo_id", "country"))
    return trips.withColumnRenamed("user", "user_nsid")


def photo_credits(spark: SparkSession, d: str) -> DataFrame:
    """Whom to credit for photos and videos, and under which license."""
    names = ["user_nsid", "user_nickname", "license_name", "license_url", "media_marker"]
    photos = latest_photos(spark, d, names).fillna("", names)
    marker = F.col("media_marker")
    at = F.struct("arrived_at", "source_file", "line_no", "user_nickname")
    rows = photos.groupBy("user_nsid", "license_name", "license_url").agg(F.count_if(marker == "0").alias("photos"), F.count_if(marker == "1").alias("videos"), F.max(at).alias("latest"))
    users = rows.groupBy("user_nsid").agg(F.max("latest")["user_nickname"].alias("raw"))
    nickname = F.coalesce(F.try_url_decode("raw"), "raw").alias("nickname")
    return rows.join(users, "user_nsid").select("user_nsid", "license_name", "license_url", nickname, "photos", "videos")


def corpus_phrases(spark: SparkSession, d: str) -> DataFrame:
    """The 10 set phrases of each corpus folder: neighbouring words that chance doesn't explain."""
    lines = read_table(spark, d, "corpus_lines").select(words.genre_of("source_file").alias("genre"), java_trim("value").alias("line"))
    return vocabulary.phrases(lines.select("genre", split_words("line").alias("words")), "genre", "words", K)


def merge_tag_spellings(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Each region's tag counts with spellings such as 'New York' and 'new-york' added up.

    The table of all spellings goes to ``folder`` if one is named.
    """
    return vocabulary.merge_spellings(country_tag_counts(spark, d), "country", "tag", folder)


def tag_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    """Where on the map each tag is used and how tightly, to tell place names from general words."""
    return places.tag_gazetteer(_mapped(latest_photos(spark, d, ["user_nsid", "user_tags", "lon", "lat"])).withColumn("user", _filled("user_nsid")))


def photo_search_index(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """A ranked word index over titles, descriptions and tags, for :func:`geotally.operators.search.search`.

    It is stored in ``folder`` if one is named.
    """
    photos = latest_photos(spark, d, ["title", "description", "user_tags"])
    texts = F.concat(F.array(_decoded("title"), _decoded("description")), F.coalesce(tag_array("user_tags"), F.array().cast("array<string>")))
    return search.build_index(photos.select("photo_id", texts.alias("texts")), "photo_id", "texts", folder)


def suggest_tags(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """10 further tags for every photo with two tags or more, its last tag being held back to test them.

    What is learned from the other tags is stored in ``folder`` if one is named;
    :func:`geotally.operators.suggest.suggest_tags` uses it for further photos.
    """
    photos = photo_catalog(spark, d).where(F.size(F.array_distinct("tags")) > 1)
    hidden = F.element_at("tags", -1)
    photos = photos.select("photo_id", F.col("user_nsid").alias("user"), "country", hidden.alias("hidden_tag"), F.array_distinct(F.array_remove("tags", hidden)).alias("tags"))
    photos, folder = written(photos, "visible_tags"), folder or work_dir(spark, "tag_suggestions")
    suggest.learn_tags(photos, folder)
    return suggest.suggest_tags(spark, folder, photos, "photo_id").select("photo_id", "hidden_tag", "suggestions")
