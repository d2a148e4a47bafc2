"""Curation, exploration, line parsing and duplicate jobs against their DuckDB statements."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkmeans.functions.arrays import to_matrix
from inkmeans.operators.curate import curate_images, labelled_images
from inkmeans.plans import explore, lines
from inkmeans.sources.tables import DIGIT_SCHEMA
from sql_compare import assert_same

EXPLORE_JOBS = [
    "ingest_digit_tables", "invalid_vector_report", "label_quality_report", "profile_digits", "preview_digits",
    "class_counts", "class_balance_by_split", "feature_stats", "class_mean_grid", "ink_by_label",
    "pixel_intensity_histogram", "split_feature_shift", "writer_contribution", "filter_labels_01",
    "filter_labels_0871", "select_features",
]


@pytest.mark.parametrize("name", EXPLORE_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_explore_matches_sql(spark, request, tmp_path, name, which):
    folder = request.getfixturevalue(which)
    job = getattr(explore, name)
    df = job(spark, folder, out_dir=str(tmp_path)) if name == "ingest_digit_tables" else job(spark, folder)
    assert_same(df, folder, getattr(explore, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lines_match_sql(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    assert_same(lines.parse_digit_lines(spark, folder, out_dir=str(tmp_path)), folder, lines.PARSE_DIGIT_LINES_SQL)
    assert_same(lines.digit_lines_report(spark, folder), folder, lines.DIGIT_LINES_REPORT_SQL)


def test_crafted_lines(spark, tmp_path):
    # Made-up export lines covering the accepted and rejected forms.
    rows = [
        ("f", 1, "# export header"),
        ("f", 2, "   "),
        ("f", 3, "3 1:10 2:20"),
        ("f", 4, "+3.0\t5:1.5  784:255\r"),
        ("f", 5, "7"),
        ("f", 6, "? 1:2"),
        ("f", 7, "2 17:"),
        ("f", 8, "2 0:4"),
        ("f", 9, "2 785:4"),
        ("f", 10, "2 3:4 3:5"),
        ("f", 11, "2 3:256"),
        ("f", 12, "7.5 1:1"),
        ("f", 13, "2 4:1 1:3"),
        ("f", 14, "2 40;12"),
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(
        str(folder / "digit_lines.parquet"))
    parsed = {r["line_no"]: r for r in lines.parse_digit_lines(spark, str(folder), out_dir=str(tmp_path / "o")).collect()}
    assert sorted(parsed) == [3, 4, 5, 13]
    assert parsed[3]["label"] == 3 and parsed[3]["features"][0] == 10.0 and parsed[3]["features"][1] == 20.0
    assert parsed[4]["label"] == 3 and parsed[4]["features"][4] == 1.5 and parsed[4]["features"][783] == 255.0
    assert parsed[5]["label"] == 7 and sum(parsed[5]["features"]) == 0.0
    assert parsed[13]["features"][0] == 3.0 and parsed[13]["features"][3] == 1.0
    q = {r["line_no"] for r in spark.read.parquet(str(tmp_path / "o" / "quarantine")).collect()}
    assert q == {6, 7, 8, 9, 10, 11, 12, 14}
    report = lines.digit_lines_report(spark, str(folder)).first()
    assert (report["n_lines"], report["n_skipped"], report["n_parsed"], report["n_quarantined"]) == (14, 2, 4, 8)


def test_long_lines_parse_or_are_quarantined(spark):
    from inkmeans.sources.lines import classify_lines

    # Made-up lines: every pixel lit, and far more tokens than an image has pixels.
    full = "7 " + " ".join(f"{i}:{i % 256}" for i in range(1, 785))
    rows = [("f", 1, full), ("f", 2, "7 " + " ".join(f"{i}:1" for i in range(1, 20001))), ("f", 3, "7 1:2\n")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    status = {r["line_no"]: r["status"] for r in classify_lines(lines).collect()}
    assert status == {1: "parsed", 2: "quarantined", 3: "quarantined"}


def test_images_of_some_classes_follow_their_latest_label(spark):
    def delivery(image_id, label, day, value, size=784):
        return image_id, label, (size, [3], [value]), None, "made-up", None, datetime.datetime(2024, 1, day)

    delivered = spark.createDataFrame([
        delivery(1, 1.0, 1, 10.0), delivery(1, 5.0, 2, 11.0),  # corrected to another class
        delivery(2, 5.0, 1, 12.0), delivery(2, 1.0, 2, 13.0),  # corrected to this class
        delivery(3, 1.0, 1, 14.0, size=9), delivery(4, 1.0, 1, 0.5), delivery(5, None, 1, 15.0), delivery(6, 1.5, 1, 16.0),
    ], DIGIT_SCHEMA).withColumn("split", F.lit("train"))
    plain = labelled_images(delivered, [1]).orderBy("image_id").toArrow()
    packed = labelled_images(delivered, [1], packed=True).orderBy("image_id").toArrow()
    assert plain.column("image_id").to_pylist() == [2, 4]
    assert plain == curate_images(delivered, labels=[1])[0].orderBy("image_id").toArrow()
    assert packed.drop(["features"]) == plain.drop(["features"])
    assert to_matrix(packed.column("features"), 784)[:, 3].tolist() == [13.0, 0.5]
    assert [len(v) for v in packed.column("features").to_pylist()] == [784, 784 * 4]
