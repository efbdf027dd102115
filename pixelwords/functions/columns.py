"""Column expressions shared by the jobs. All of them stay inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed of the repeatable train/test split and the share of train images in percent.
SPLIT_SEED = "1234"
TRAIN_PERCENT = 70

#: Lowest patch contrast that the descriptor extractor keeps.
MIN_ENERGY = 0.005

#: Length of one gradient descriptor (4 x 4 cells of 8 orientations).
DESCRIPTOR_LENGTH = 128


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def portable_hash(text: str | Column) -> Column:
    """The first 8 hex digits of the MD5 of the UTF-8 text, as a non-negative integer.

    Any engine with MD5 computes the same value, so splits, folds and samples
    are repeatable outside Spark too.
    """
    return F.conv(F.substring(F.md5(col_of(text)), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: str, text: str | Column) -> Column:
    """``portable_hash(seed + ':' + text)``."""
    return portable_hash(F.concat(F.lit(f"{seed}:"), col_of(text)))


def sampled(seed: str, text: str | Column, share: float) -> Column:
    """True for about ``share`` of all texts, the same ones on every run; never for none of many."""
    return seeded_hash(seed, text) < F.lit(math.ceil(share * (1 << 32)))


def split_of(image: str | Column, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from the image path alone, so it never depends on other rows."""
    return F.when(F.pmod(seeded_hash(seed, image), F.lit(100)) < train_percent, F.lit("train")).otherwise(
        F.lit("test")
    )


def parent_folder(path: str | Column) -> Column:
    """The name of the folder that holds a file: the class of an image."""
    return F.element_at(F.split(col_of(path), "/"), -2)


def is_valid_keypoint(energy: str = "energy", descriptor: str = "descriptor") -> Column:
    """A full-length descriptor with a real contrast of at least the extraction threshold.

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    """
    e = F.col(energy)
    return (
        F.coalesce(F.size(F.col(descriptor)) == DESCRIPTOR_LENGTH, F.lit(False))
        & e.isNotNull()
        & ~F.isnan(e)
        & (e >= F.lit(MIN_ENERGY))
    )


def hour_start(ts: str | Column) -> Column:
    """The UTC hour that holds a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two equal-length numeric arrays."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v
    )


def trim_space(c: str | Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds from both ends."""
    return F.regexp_replace(col_of(c), r"^[\s]+|[\s]+$", "")
