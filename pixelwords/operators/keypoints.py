"""Keypoint tables as the extractor appends them: current runs, validation, flattening.

An extractor appends one row per keypoint. An image may be extracted again, in
which case its newest run replaces all older rows, and a row may be delivered
more than once as an exact copy (same ``kp_id``). These operators turn that log
into the current, valid keypoints the vocabulary works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.functions.columns import DESCRIPTOR_LENGTH, MIN_ENERGY, is_valid_keypoint, parent_folder


def latest_runs(keypoints: DataFrame, image: str = "image", at: str = "extracted_at") -> DataFrame:
    """``(run_image, latest_at)``: the time of the newest extraction run of every image.

    A partial aggregate, so a single image holding a large share of rows is
    reduced on the map side before the shuffle.
    """
    return keypoints.groupBy(F.col(image).alias("run_image")).agg(F.max(at).alias("latest_at"))


def keep_latest_runs(
    rows: DataFrame, runs: DataFrame, image: str = "image", at: str = "extracted_at"
) -> DataFrame:
    """Rows of ``rows`` that belong to their image's newest run in ``runs``.

    A semi-join on (image, run time): the run table has one row per image and
    adaptive execution broadcasts it while it is small; otherwise both sides
    shuffle on the two keys and skewed images are split by the skew-join rule.
    """
    cond = (F.col(image) == F.col("run_image")) & (F.col(at) == F.col("latest_at"))
    return rows.join(runs, cond, "left_semi")


def once_per_id(rows: DataFrame) -> DataFrame:
    """Each ``kp_id`` once. Repeated deliveries are exact copies, so a distinct
    over all columns keeps one of them; it aggregates on grouping keys only,
    which Spark runs as a hash aggregate with a map-side combine."""
    return rows.distinct()


def current_keypoints(keypoints: DataFrame) -> DataFrame:
    """Each image's rows from its newest run, each ``kp_id`` once, all columns unchanged.

    Merging the same rows again changes nothing, and arrival order does not
    matter: a late older run never replaces a newer one.
    """
    return once_per_id(keep_latest_runs(keypoints, latest_runs(keypoints)))


def valid_keypoints(keypoints: DataFrame) -> DataFrame:
    """Rows with a 128-value descriptor and a real energy of at least the threshold."""
    return keypoints.filter(is_valid_keypoint())


def clean_keypoints(keypoints: DataFrame, columns: list[str] | None = None, once: bool = True) -> DataFrame:
    """Current, valid keypoints, each ``kp_id`` once (unless ``once`` is false).

    The newest run is found over all rows of an image, valid or not. The row
    filter and the column projection run before the semi-join, so only the
    needed columns of valid rows are shuffled. Callers that narrow the rows
    further (such as word assignment) pass ``once=False`` and remove repeated
    deliveries after narrowing, which shuffles far less.
    """
    cols = columns or list(keypoints.columns)
    for needed in ("kp_id", "image", "extracted_at"):
        if needed not in cols:
            cols = cols + [needed]
    rows = keep_latest_runs(valid_keypoints(keypoints).select(*cols), latest_runs(keypoints))
    return once_per_id(rows) if once else rows


def flatten_descriptors(df: DataFrame, descriptor: str = "descriptor", out: str = "features") -> DataFrame:
    """The signed byte descriptor as an ``array<double>`` for clustering."""
    return df.withColumn(out, F.transform(F.col(descriptor), lambda v: v.cast("double")))


def filter_keypoints(keypoints: DataFrame) -> DataFrame:
    """Valid keypoints of every extraction run, each ``kp_id`` once, flattened to doubles.

    Columns: kp_id, image, label (the path's parent folder), extracted_at, features.
    """
    rows = once_per_id(valid_keypoints(keypoints).select("kp_id", "image", "extracted_at", "descriptor"))
    return flatten_descriptors(rows).select(
        "kp_id", "image", parent_folder("image").alias("label"), "extracted_at", "features"
    )


def validation_reasons(keypoints: DataFrame) -> DataFrame:
    """One row per distinct ``kp_id``: kp_id, image, copies, reason.

    ``reason`` is the first rule a record breaks, in this order: superseded (its
    image has a newer run), no_descriptor, bad_length, bad_energy (null or NaN),
    low_energy, no_label (null or blank); null for a good record.
    """
    runs = latest_runs(keypoints)
    # Repeated deliveries are exact copies: grouping on every column counts them
    # with a hash aggregate on the keys alone.
    cols = ["kp_id", "image", "label", "x", "y", "energy", "descriptor", "extracted_at"]
    per_id = keypoints.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    joined = per_id.join(runs, per_id["image"] == runs["run_image"], "left")
    e = F.col("energy")
    reason = (
        F.when(F.col("extracted_at") < F.col("latest_at"), "superseded")
        .when(F.col("descriptor").isNull(), "no_descriptor")
        .when(F.size("descriptor") != DESCRIPTOR_LENGTH, "bad_length")
        .when(e.isNull() | F.isnan(e), "bad_energy")
        .when(e < MIN_ENERGY, "low_energy")
        .when(F.col("label").isNull() | F.col("label").rlike(r"^\s*$"), "no_label")
    )
    return joined.select(
        "kp_id", "image", "copies", reason.alias("reason"), "label", "x", "y", "energy", "descriptor", "extracted_at"
    )
