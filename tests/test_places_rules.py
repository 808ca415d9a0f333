"""First place mention and one resolution per name."""

from postscape.operators.places import extract_places, geo_coverage, geocode_places, geolocate

GAZ = "place_id bigint, name string, lat double, lon double, importance int, kind string"


def gazetteer(spark):
    return spark.createDataFrame([
        (1, "york", 53.9, -1.1, 5, "city"), (2, "new york", 40.7, -74.0, 9, "city"),
        (3, "paris", 48.8, 2.3, 7, "city"), (4, "paris", 33.6, -95.5, 7, "town"),
        (5, "nowhere", None, None, 3, "town"), (6, "null island", 0.0, 0.0, 1, "landmark"),
    ], GAZ)


def posts(spark):
    return spark.createDataFrame([
        (1, "live from new york and paris"), (2, "back to york"), (3, "nothing here"),
        (4, "lost in nowhere then paris"), (5, "visit null island"), (6, ""), (7, "york new york"),
    ], "seq bigint, cleaned_text string")


def test_first_and_longest_mention(spark):
    got = {r.seq: (r.location_name, r.word_pos) for r in extract_places(posts(spark), gazetteer(spark)).collect()}
    assert got == {1: ("new york", 2), 2: ("york", 2), 4: ("nowhere", 2), 5: ("null island", 1), 7: ("york", 0)}


def test_resolution_and_misses(spark):
    located = {r.seq: (r.location_name, r.lat, r.lon) for r in geolocate(posts(spark), gazetteer(spark)).collect()}
    assert located[1] == ("new york", 40.7, -74.0)
    assert located[4] == ("nowhere", None, None)
    assert located[5] == ("null island", 0.0, 0.0)
    assert located[3] == (None, None, None)
    mentions = extract_places(posts(spark), gazetteer(spark))
    names = {r.location_name: r.place_id for r in geocode_places(mentions, gazetteer(spark)).collect()}
    assert names["york"] == 1 and names["nowhere"] == 5


def test_ambiguous_name_resolves_once(spark):
    p = spark.createDataFrame([(1, "paris")], "seq bigint, cleaned_text string")
    rows = geocode_places(extract_places(p, gazetteer(spark)), gazetteer(spark)).collect()
    assert [(r.place_id, r.n_posts) for r in rows] == [(3, 1)]


def test_coverage(spark):
    cov = geo_coverage(geolocate(posts(spark), gazetteer(spark))).first().asDict()
    assert cov == {"total": 7, "with_place": 5, "geocoded": 4, "distinct_places": 4, "lookups_saved": 1,
                   "off_map": 3}
