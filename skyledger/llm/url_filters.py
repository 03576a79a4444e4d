"""Filter page captures by dated URL lists.

A list changes over time: entries are added and removed on given dates.  Each
entry's changes become intervals in which it was active.  A capture is held
against the entries that were active when it was fetched, so that a crawl can be
filtered by what was known at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import saved


def active_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, since, until) from dated changes (list, entry, changed_at, added).

    ``until`` is exclusive and null while the entry is still active.  Repeated
    changes don't matter; of contrary changes at one moment the removal holds.
    Changes without a date or entry are ignored.  Entries are hosts, domains or
    URLs, written in any of the ways that captured URLs are.
    """
    once = (changes.where("entry is not null and changed_at is not null and added is not null")
            .groupBy("list", F.concat_ws("/", *_host_and_path(F.col("entry"))).alias("entry"), "changed_at").agg(F.min("added").alias("added")))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = once.withColumn("before", F.lag("added", 1, False).over(history)).where("added <> before")
    return (turns.withColumn("until", F.lead("changed_at").over(history)).where("added")
            .select("list", "entry", F.col("changed_at").alias("since"), "until"))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of a URL and its path's steps.

    Schemes, ports, user names, queries and fragments don't count, nor do case and
    needless slashes.
    """
    plain = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(plain, r"/.*$", ""), r"^[^@]*@|:\d+$|\.$", "")
    return host, F.array_remove(F.split(F.regexp_replace(plain, r"^[^/]*/?", ""), "/"), "")


def url_keys(url: Column) -> Column:
    """What list entries may name a URL by: its host, each parent domain, and host with each leading path."""
    host, steps = _host_and_path(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, n), "/")))
    return F.array_remove(F.array_distinct(F.concat(domains, F.transform(paths, lambda x: F.rtrim(x, F.lit("/"))))), "")


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """capture_id, url, fetched_at, blocked, matches for every row of ``captures``.

    ``captures`` holds capture_id (unique), url and fetched_at; ``changes`` the
    dated changes of all lists.  ``matches`` lists the entries active at fetch
    time as (list, entry, since), sorted.  Captures without url or time match
    nothing.  Other columns are ignored, an empty table gives an empty result.

    Captures and intervals meet per entry and month: an entry that changes often
    costs a capture only the changes of one month.
    """
    captures = captures.select("capture_id", "url", "fetched_at")
    month = lambda time: (F.year(time) * 12 + F.month(time)).cast("int")
    intervals = saved(active_intervals(changes), "intervals")
    last = captures.agg(F.max("fetched_at")).first()[0]
    end = F.coalesce("until", F.greatest(F.lit(last).cast("timestamp"), "since"))
    monthly = intervals.withColumn("month", F.explode(F.sequence(month(F.col("since")), month(end))))
    asked = (captures.where("url is not null and fetched_at is not null")
             .select("capture_id", "fetched_at", month(F.col("fetched_at")).alias("month"),
                     F.explode(url_keys(F.col("url"))).alias("entry")))
    found = (asked.join(monthly, ["entry", "month"])
             .where("fetched_at >= since and (until is null or fetched_at < until)")
             .groupBy("capture_id").agg(F.array_sort(F.collect_set(F.struct("list", "entry", "since"))).alias("matches")))
    empty = F.array().cast(found.schema["matches"].dataType)
    return captures.join(found, "capture_id", "left").select(
        "capture_id", "url", "fetched_at", F.col("matches").isNotNull().alias("blocked"),
        F.coalesce("matches", empty).alias("matches"))
