"""Jobs on manifest catalogues: parsing, merging, duplicates and coverage of extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import is_valid_keypoint, trim_space
from pixelwords.operators.keypoints import keep_latest_runs, latest_runs, once_per_id
from pixelwords.plans.common import Corpus
from pixelwords.sources.manifests import manifest_time, parse_manifest

#: Lines per block when numbering the non-blank lines of a manifest.
RANK_BLOCK = 4096


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines parsed into (manifest, line_no, image, label, written_at); lines without a label are reported."""
    run = Corpus(spark, folder, "manifest")
    parsed = parse_manifest(run.table("manifest_lines")).select(
        "manifest", "line_no", "image", "label", manifest_time("manifest").alias("written_at")
    )
    parsed = run.save(parsed, "catalogue")
    parsed.filter(F.col("label").isNull()).write.mode("overwrite").parquet(f"{run.run_dir}/lines_without_label")
    return parsed


def merge_manifests_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One class per image over all manifests, the latest manifest's last line winning."""
    run = Corpus(spark, folder, "merged_catalogue")
    parsed = parse_manifest(run.table("manifest_lines")).filter(F.col("label").isNotNull())
    order = F.struct(manifest_time("manifest").alias("t"), F.col("line_no"))
    merged = parsed.groupBy("image").agg(
        F.max_by("label", order).alias("label"),
        F.countDistinct("manifest").alias("manifests"),
        F.countDistinct("label").alias("labels"),
    )
    return run.save(merged, "catalogue")


def _line_ranks(lines: DataFrame) -> DataFrame:
    """Non-blank trimmed lines with ``rank``, their 1-based position among the manifest's non-blank lines.

    A running count over blocks of lines: the window over a whole manifest only
    sees one row per block, so a very long manifest is never sorted in one task.
    """
    nb = lines.select("manifest", "line_no", trim_space("line").alias("text")).filter(F.col("text") != "")
    nb = nb.withColumn("_block", F.floor(F.col("line_no") / RANK_BLOCK))
    per_block = nb.groupBy("manifest", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("manifest").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("manifest", "_block").orderBy("line_no")
    ranked = nb.withColumn("_r", F.row_number().over(within)).join(offsets, ["manifest", "_block"])
    return ranked.select("manifest", "line_no", "text", (F.col("_offset") + F.col("_r")).alias("rank"))


def duplicate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests grouped by identical content (their non-blank trimmed lines in order).

    Content is compared by a fingerprint of three independent hash sums over
    (position, line) plus the line count, so no manifest is gathered in one place.
    """
    ranked = _line_ranks(Corpus(spark, folder).table("manifest_lines"))
    dec = "decimal(38,0)"
    prints = ranked.groupBy("manifest").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("rank", "text").cast(dec)).alias("_h1"),
        F.sum(F.hash("rank", "text").cast(dec)).alias("_h2"),
        F.sum(F.xxhash64("text", "rank", F.lit("pixelwords")).cast(dec)).alias("_h3"),
    )
    all_manifests = Corpus(spark, folder).table("manifest_lines").select("manifest").distinct()
    prints = all_manifests.join(prints, "manifest", "left").fillna(0, subset=["lines"])
    key = ["lines", "_h1", "_h2", "_h3"]
    w = Window.partitionBy(*key)
    return prints.select(
        "manifest",
        F.col("lines").cast("bigint").alias("lines"),
        F.min("manifest").over(w).alias("grp"),
        F.count(F.lit(1)).over(w).alias("copies"),
    )


def _catalogue_images(spark: SparkSession, folder: str) -> DataFrame:
    lines = Corpus(spark, folder).table("manifest_lines")
    return parse_manifest(lines).select("image").distinct()


def keypoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued image: current valid keypoints, current rows, longest descriptor, extraction runs."""
    run = Corpus(spark, folder)
    kp = run.table("keypoints").select("kp_id", "image", "extracted_at", "energy", "descriptor")
    runs = kp.groupBy("image").agg(F.countDistinct("extracted_at").alias("runs"))
    current = once_per_id(keep_latest_runs(kp, latest_runs(kp)))
    per = current.groupBy("image").agg(
        F.sum(is_valid_keypoint().cast("int")).alias("keypoints"),
        F.count(F.lit(1)).alias("current_rows"),
        F.max(F.when(F.col("descriptor").isNotNull(), F.size("descriptor"))).alias("max_descriptor"),
    )
    out = _catalogue_images(spark, folder).join(per, "image", "left").join(runs, "image", "left")
    return out.select(
        "image",
        F.coalesce(F.col("keypoints"), F.lit(0)).cast("bigint").alias("keypoints"),
        F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
        F.col("max_descriptor").cast("int"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
    )


def catalogue_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Images catalogued but never extracted, and extracted but never catalogued."""
    cat = _catalogue_images(spark, folder).withColumn("in_catalogue", F.lit(True))
    kp = Corpus(spark, folder).table("keypoints")
    extracted = kp.filter(is_valid_keypoint()).select("image").distinct().withColumn("extracted", F.lit(True))
    both = cat.join(extracted, "image", "full_outer")
    return both.select(
        "image",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
        F.coalesce(F.col("extracted"), F.lit(False)).alias("extracted"),
    ).filter(F.col("in_catalogue") != F.col("extracted"))


_PARSED_SQL = """
WITH t AS (
  SELECT manifest, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS text FROM manifest_lines
), parsed AS (
  SELECT manifest, line_no, regexp_extract(text, '^(\\S+)', 1) AS image,
         nullif(regexp_replace(regexp_replace(text, '^\\S+', ''), '^\\s+|\\s+$', '', 'g'), '') AS label,
         make_timestamp(regexp_extract(manifest, '(\\d+)', 1)::BIGINT * 1000) AS written_at
  FROM t WHERE text <> ''
)
"""

#: Reference SQL: parsed manifest lines.
READ_MANIFEST_SQL = _PARSED_SQL + "SELECT manifest, line_no, image, label, written_at FROM parsed"

#: Reference SQL: merged catalogue, latest manifest winning.
MERGE_MANIFESTS_SQL = (
    _PARSED_SQL
    + """SELECT image, arg_max(label, (written_at, line_no)) AS label, count(DISTINCT manifest) AS manifests,
       count(DISTINCT label) AS labels FROM parsed WHERE label IS NOT NULL GROUP BY image"""
)

#: Reference SQL: manifests grouped by identical content.
DUPLICATE_MANIFESTS_SQL = """
WITH t AS (
  SELECT manifest, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS text FROM manifest_lines
), content AS (
  SELECT m.manifest, count(t.text) AS lines,
         coalesce(string_agg(t.text, chr(10) ORDER BY t.line_no), '') AS body
  FROM (SELECT DISTINCT manifest FROM manifest_lines) m
  LEFT JOIN t ON t.manifest = m.manifest AND t.text <> ''
  GROUP BY m.manifest
)
SELECT manifest, lines, min(manifest) OVER (PARTITION BY body) AS grp,
       count(*) OVER (PARTITION BY body) AS copies FROM content
"""

#: Reference SQL: keypoint summary per catalogued image.
KEYPOINT_SUMMARY_SQL = (
    _PARSED_SQL
    + """, cat AS (SELECT DISTINCT image FROM parsed),
latest AS (SELECT image, max(extracted_at) AS latest_at, count(DISTINCT extracted_at) AS runs
           FROM keypoints GROUP BY image),
cur AS (SELECT DISTINCT k.kp_id, k.image, k.energy, k.descriptor FROM keypoints k
        JOIN latest l ON k.image = l.image AND k.extracted_at = l.latest_at),
per AS (SELECT image,
               count(*) FILTER (WHERE len(descriptor) = 128 AND energy >= 0.005
                                AND lower(energy::VARCHAR) NOT LIKE '%nan%') AS keypoints,
               count(*) AS current_rows, max(len(descriptor))::INT AS max_descriptor FROM cur GROUP BY image)
SELECT c.image, coalesce(p.keypoints, 0) AS keypoints, coalesce(p.current_rows, 0) AS current_rows,
       p.max_descriptor, coalesce(l.runs, 0) AS runs
FROM cat c LEFT JOIN per p USING (image) LEFT JOIN latest l USING (image)"""
)

#: Reference SQL: catalogue against extraction.
COVERAGE_SQL = (
    _PARSED_SQL
    + """, cat AS (SELECT DISTINCT image FROM parsed),
ext AS (SELECT DISTINCT image FROM keypoints WHERE len(descriptor) = 128 AND energy >= 0.005
        AND lower(energy::VARCHAR) NOT LIKE '%nan%')
SELECT coalesce(c.image, e.image) AS image, c.image IS NOT NULL AS in_catalogue, e.image IS NOT NULL AS extracted
FROM cat c FULL OUTER JOIN ext e ON c.image = e.image
WHERE c.image IS NULL OR e.image IS NULL"""
)
