"""Catalog image bytes from an image file store, attached as base64 text.

The store is scanned with Spark's ``binaryFile`` source (one row per file, read in parallel) and
joined to the image rows on the company folder and file name, so no per-image request is made. Missing files give a
null base64 and keep the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files are stored as ``<company>/imagenes/<file>``; that tail of a path or URL is the join key.
STORE_KEY = r"([^/]+/imagenes/[^/]+)$"


def scan_store(spark: SparkSession, store: str, glob: str = "*") -> DataFrame:
    """File name and bytes of every file under ``store``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(store))
    return files.select(F.regexp_extract("path", STORE_KEY, 1).alias("file_name"), "content")


def image_base64(spark: SparkSession, images: DataFrame, store: str) -> DataFrame:
    """Adds ``base64`` (no line breaks) to image rows holding ``url_imagen``."""
    files = scan_store(spark, store)
    named = images.withColumn("file_name", F.regexp_extract("url_imagen", STORE_KEY, 1))
    return (named.join(files, ["file_name"], "left")
            .withColumn("base64", F.regexp_replace(F.base64("content"), r"[\r\n]", ""))
            .drop("content", "file_name"))
