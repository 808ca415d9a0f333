"""Map features, GeoJSON documents and the summary array round-trip."""

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from postscape.plans.stages import  export_map

POSTS = ("seq bigint, ord bigint, id string, text string, created_at string, cluster_label string, "
         "cluster_title string, ctfidf_keywords string, location_name string, lat double, lon double, "
         "umap_x double, umap_y double")


def posts(spark):
    return spark.createDataFrame([
        (1, 2, "a1", "Hindi नमस्ते text", None, "B", "Bee", "k1 | k2", "delhi", 28.6, 77.2, 1.5, None),
        (2, 1, None, "zero point", "2025-01-01", "A", "", "", "null island", 0.0, 0.0, None, None),
        (3, 0, "a3", "no place", "x", "A", "Ay", "", None, None, None, 0.1, 0.2),
        (4, 3, "a4", "named, no point", "y", "C", "Cee", "k", "nowhere", None, None, None, None),
    ], POSTS)


def written_document(path):
    return "".join(part.read_text(encoding="utf-8") for part in sorted(Path(path).glob("part-*")))


def test_empty_export_is_a_valid_document(spark):
    out = tempfile.mkdtemp(prefix="export-empty-")
    result = export_map(posts(spark).where(F.lit(False)), out)
    assert result.features.count() == 0
    assert json.loads(written_document(result.geojson_path)) == {"type": "FeatureCollection", "features": []}
    summary = spark.read.option("wholetext", "true").text(result.summary_path).first().value
    assert json.loads(summary) == []
