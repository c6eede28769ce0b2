"""Inputs at the edge of what the tables hold: none of them may lose a row or a character."""

import contextlib
import io
import shutil

from pyspark.sql import functions as F

from tessera.functions.text import emoji_to_words, unescape_text
from tessera.operators.images import irregularity
from tessera.operators.summaries import describe, five_number_summary
from tessera.plans import accidents, lesion_models, lesions
from tessera.sources.files import read_sentinel_csv
from tessera.sources.storage import write_and_reload


def test_padded_character_references(spark):
    df = spark.createDataFrame([("&#0000000065;&#x000000000042;&#9999999999;",)], "t string")
    assert df.select(unescape_text(F.col("t"))).first()[0] == "AB�"


def test_empty_partitioned_table_keeps_its_schema(spark):
    df = spark.createDataFrame([], "a int, b string, c double")
    back = write_and_reload(df, "empty", partition_by=["b"])
    assert back.count() == 0 and dict(back.dtypes) == dict(df.dtypes)


def test_image_without_border_pixels_keeps_its_row(spark):
    border = spark.createDataFrame([], "image_id string, row int, col int")
    box = spark.createDataFrame([("full", 5.0, 5.0)], "image_id string, centre_row double, centre_col double")
    assert [tuple(r) for r in irregularity(border, box).collect()] == [("full", 0, None)]


def test_images_with_both_diagnoses_are_classified(spark, sf001, tmp_path):
    for name in ("lesion_images", "lesion_labels"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"source_{name}.parquet")
    images = spark.read.parquet(str(tmp_path / "source_lesion_images.parquet"))
    labels = spark.read.parquet(str(tmp_path / "source_lesion_labels.parquet"))
    both = (F.col("split") == "test") & (F.col("melanoma") == 1)
    images.write.parquet(str(tmp_path / "lesion_images.parquet"))
    labels.withColumn("keratosis", F.when(both, 1.0).otherwise(F.col("seborrheic_keratosis"))).drop("seborrheic_keratosis") \
        .withColumnRenamed("keratosis", "seborrheic_keratosis").write.parquet(str(tmp_path / "lesion_labels.parquet"))
    rows = lesion_models.standardize(spark, str(tmp_path)).where("split = 'test'").count()
    assert lesion_models.decision_tree(spark, str(tmp_path)).count() == rows


def test_each_label_row_gets_one_class(spark, tmp_path):
    rows = [("a", "test", 1.0, 0.0), ("a", "test", 1.0, 0.0), ("b", "test", 0.0, 1.0), ("c", "test", 1.0, 1.0), ("d", "test", 0.0, 0.0)]
    spark.createDataFrame(rows, "image_id string, split string, melanoma double, seborrheic_keratosis double") \
        .write.parquet(str(tmp_path / "lesion_labels.parquet"))
    got = sorted((r["image_id"], r["class"]) for r in lesions.class_from_flags(spark, str(tmp_path)).collect())
    assert got == [("a", "melanoma"), ("a", "melanoma"), ("b", "keratosis"), ("c", "conflict"), ("d", "healthy")]


def test_variables_without_values_keep_their_row(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0), ("b", None)], "variable string, value double")
    assert sorted(tuple(r) for r in five_number_summary(rows).collect()) == [
        ("a", 0, None, None, None, None, None), ("b", 1, 2.0, None, 2.0, 2.0, 2.0)]
    assert sorted(tuple(r) for r in describe(rows).collect()) == [
        ("a", 0, None, None, None, None, None, None, None), ("b", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)]


def test_text_marker_in_a_number_column_is_missing(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,code\n1,NA\n2,-1\n3,7\n4,\n")
    df = read_sentinel_csv(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "id int, code int").schema, ("-1", "NA"))
    assert df.dtypes == [("id", "int"), ("code", "int")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None), (2, None), (3, 7), (4, None)]


def test_variation_selector_leaves_no_word(spark):
    df = spark.createDataFrame([("I \u2764\ufe0f\u2764 it",)], "t string")
    assert df.select(emoji_to_words(F.col("t"))).first()[0].split() == ["I", "heavy_black_heart", "heavy_black_heart", "it"]


def test_district_filter_reaches_the_scan(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        accidents.severity_by_year(spark, sf0001).explain("formatted")
    assert "EqualTo(local_authority_district,102)" in out.getvalue()
