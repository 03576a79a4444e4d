"""Find the licence of every file in a tree.

Sentences that speak of licensing are compared with known notices by the cosine
of their TF-IDF vectors.  An SPDX line settles a file's licence.  A sentence may be a line's or run over several lines of
a paragraph, as in the comment at the head of a source file.  A file that states no licence itself inherits the one
of the licence file in its nearest ancestor directory, found by joining on
directory paths.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import saved

SIMILARITY = 0.7
_CUE = r"(?i)licen[sc]|copyright|redistribut|permission|public domain|free software"
_SENTENCE_END = r"(?<=[.!?])\s+"
# Lines without letters and digits part paragraphs.
_PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_LINE_BREAK = r"\s*\n[^\p{L}\p{N}\n]*(?:(?:dnl|rem|REM)\s)?"
# A licence identifier or an expression of several, as in "(MIT OR Apache-2.0)".
_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?: (?:OR|AND|WITH) [A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
_SPDX_VERSIONS = r"(-only|-or-later|\+)(?= |$)"
_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense|notice)([.-][^/]*)?$"


def known_notices(spark: SparkSession) -> DataFrame:
    """(license, notice, extends): the library's list of licence notices."""
    return spark.sql((Path(__file__).parent / "license_notices.sql").read_text(encoding="utf-8"))


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _sentences(text: Column) -> Column:
    """The sentences of each line, and those of each paragraph without line breaks and comment marks."""
    joined = F.transform(F.split(text, _PARAGRAPH_END), lambda part: F.split(F.regexp_replace(part, _LINE_BREAK, " "), _SENTENCE_END))
    return F.array_union(F.split(text, rf"\n+|{_SENTENCE_END}"), F.flatten(joined))


def scan_licenses(files: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """path, license, similarity, basis, stated_in for every row of ``files`` (path, text).

    ``basis`` is ``own`` where the file itself states the licence, ``inherited``
    where a licence file of the nearest ancestor directory does, else null like
    the licence.  ``stated_in`` is the path of the file that states it.  Of
    several notices in a file the most similar counts, ties going to the
    licence's name; a licence that another one found in the file extends doesn't
    count.  The first SPDX line goes before all notices.  Null and empty texts state nothing, rows without a path
    inherit nothing.  Repeated rows stay repeated, other columns are ignored, an
    empty table gives an empty result.
    """
    files = files.select("path", "text")
    notices = known_notices(files.sparkSession) if notices is None else notices
    stated = saved(_stated(files, notices), "stated")

    folders = stated.where(F.col("path").rlike(_LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("ancestor")).agg(
        F.max_by(F.struct("license", "similarity", F.col("path").alias("stated_in")),
                 F.struct("similarity", "license", "path")).alias("inherited"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("ancestor")).join(folders, "ancestor")
               .groupBy("folder").agg(F.max_by("inherited", F.length("ancestor")).alias("inherited")))

    own = stated.select(F.col("path"), F.struct("license", "similarity", F.col("path").alias("stated_in")).alias("own"))
    found = F.coalesce("own", "inherited")
    basis = F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
    return (files.select("path", _folder(F.col("path")).alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", found["license"].alias("license"), found["similarity"].alias("similarity"),
                    basis.alias("basis"), found["stated_in"].alias("stated_in")))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _stated(files: DataFrame, notices: DataFrame) -> DataFrame:
    """(path, license, similarity) of the files that state a licence themselves."""
    if "extends" not in notices.columns:
        notices = notices.withColumn("extends", F.lit(None).cast("string"))
    notices = notices.select("license", "notice", "extends").distinct().withColumn("notice_id", F.row_number().over(Window.orderBy("license", "notice")))
    words = notices.select("notice_id", F.struct("license", "extends").alias("license"), F.explode(_terms(F.col("notice"))).alias("term"))
    counts = words.groupBy("notice_id", "license", "term").agg(F.count(F.lit(1)).alias("n"))
    size = notices.agg(F.count(F.lit(1)).alias("notices"))
    idf = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(F.broadcast(size))
           .select("term", (F.log((F.col("notices") + 1) / (F.col("df") + 1)) + 1).alias("idf")))
    unknown = size.select((F.log(F.col("notices") + 1) + 1).alias("unknown"))
    norm = F.sqrt(F.sum(F.pow(F.col("n") * F.col("idf"), F.lit(2))).over(Window.partitionBy("notice_id")))
    known = counts.join(idf, "term").select("notice_id", "license", "term", (F.col("n") * F.col("idf") / norm).alias("weight"))

    sentences = (files.where("path is not null").where(F.col("text").rlike(_CUE))
                 .select("path", F.explode(_sentences(F.col("text"))).alias("sentence"))
                 .where(F.col("sentence").rlike(_CUE)))
    # Equal sentences, of which a corpus has many, are compared once.
    distinct = saved(sentences.select("sentence").distinct(), "sentences")
    said = (distinct.select("sentence", F.explode(_terms(F.col("sentence"))).alias("term"))
            .groupBy("sentence", "term").agg(F.count(F.lit(1)).alias("n"))
            .join(F.broadcast(idf), "term", "left").join(F.broadcast(unknown))
            .withColumn("weight", F.col("n") * F.coalesce("idf", "unknown")))
    lengths = said.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    cosines = (said.select("sentence", "term", F.col("weight").alias("own")).join(F.broadcast(known), "term")
               .groupBy("sentence", "notice_id", "license").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
               .join(lengths, "sentence").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 9))
               .where(F.col("similarity") >= SIMILARITY)
               .groupBy("sentence").agg(F.max(F.struct("similarity", "license")).alias("best")))
    noticed = sentences.join(cosines, "sentence").select("path", F.lit(False).alias("tagged"), "best.similarity", "best.license.*")
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), _SPDX_VERSIONS, "")
    tagged = files.where("path is not null").select("path", F.lit(True).alias("tagged"), F.lit(1.0).alias("similarity"),
                                                    tag.alias("license"), F.lit(None).cast("string").alias("extends"))
    found = (noticed.unionByName(tagged.where("license <> ''")).groupBy("path", "license", "extends")
             .agg(F.max(F.struct("tagged", "similarity", "license")).alias("one"))
             .groupBy("path").agg(F.collect_list("one").alias("all"), F.collect_set("extends").alias("extended")))
    # A tag may name a licence that the file's notices extend.
    counted = F.filter("all", lambda one: one["tagged"] | ~F.array_contains("extended", one["license"]))
    return found.select("path", F.array_max(counted).alias("best")).select("path", "best.license", "best.similarity")
