"""URL filters with a memory: captures are judged by the block and allow lists of the day they were fetched.

List changes (an entry added or removed at a time) become validity intervals, and an as-of join looks up
each capture among the entries in force at its fetch time.  An entry names a host, which covers its
subdomains, or a host with the beginning of a path.  The most specific entry decides; of equally specific
ones, an allow list wins.

Intervals are cut at fixed periods and joined on entry and period, so a capture meets only the few pieces
of its own period, however long an entry's history is.  A list of any size is joined by shuffling; a
host with a large share of all captures is split by adaptive execution.

Results for odd input: a capture without a host or fetch time matches nothing and passes; repeated list
changes count once, and of an addition and a removal at the same time the removal holds; changes without
an entry or time are void; repeated captures are each reported; without entries everything passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30


def url_host(url: str) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if it has none."""
    found = F.regexp_extract(F.lower(F.col(url)), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def entry_keys(url: str, most_labels: int | None = None, most_directories: int | None = None) -> Column:
    """All entries that would cover a URL, the most specific first.

    Where no entry has more than ``most_labels`` host labels or ``most_directories`` directories, longer
    ones can be left out.
    """
    labels = F.split(url_host(url), r"\.")
    n = F.size(labels) if most_labels is None else F.least(F.size(labels), F.lit(max(most_labels, 1)))
    hosts = F.transform(F.sequence(F.lit(0), n - 1),
                        lambda i: F.array_join(F.slice(labels, F.size(labels) - n + i + 1, n - i), "."))
    path = F.regexp_extract(F.col(url), r"^\s*[^:/?#]+://[^/?#]*(/[^?#]*)", 1)
    directories = F.filter(F.split(path, "/"), lambda part: part != "")
    depth = F.size(directories) if most_directories is None else F.least(F.size(directories), F.lit(most_directories))
    paths = F.when(depth > 0, F.transform(
        F.sequence(depth, F.lit(1), F.lit(-1)),
        lambda k: F.concat(url_host(url), F.lit("/"), F.array_join(F.slice(directories, F.lit(1), k), "/"))))
    return F.when(url_host(url).isNotNull(), F.concat(F.coalesce(paths, F.array().cast("array<string>")), hosts))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, allows, entry, valid_from, valid_to`` from ``list_name, allows, entry, active, changed_at``.

    ``valid_to`` is exclusive and null while an entry is in force.  Additions of an entry that is in force
    already, and removals of one that is not, change nothing.
    """
    of_entry = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    events = (changes.filter(F.col("entry").isNotNull() & F.col("changed_at").isNotNull() & F.col("active").isNotNull())
                     .groupBy("list_name", "entry", "changed_at")
                     .agg(F.min("active").alias("active"), F.max(F.coalesce("allows", F.lit(False))).alias("allows")))
    turns = (events.withColumn("_before", F.coalesce(F.lag("active").over(of_entry), F.lit(False)))
                   .filter(F.col("active") != F.col("_before")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(of_entry)).filter("active")
                 .select("list_name", "allows", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def _period(time: Column | str) -> Column:
    return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86400))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of ``captures(page_id, url, fetched_at)`` with its verdict and the entry that decided it."""
    pages = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    last = F.lit(pages.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    pieces = (validity_intervals(changes.withColumn("changed_at", F.col("changed_at").cast("timestamp")))
              .filter(F.col("valid_from") <= last)
              .withColumn("period", F.explode(F.sequence(_period("valid_from"), _period(F.least("valid_to", last))))))
    # crawled URLs can be far deeper than any entry
    parts = F.split("entry", "/")
    deepest = changes.agg(F.max(F.size(F.split(parts[0], r"\."))), F.max(F.size(parts) - 1)).first()
    # a page's verdict depends on its URL and time alone, so equal ones are looked up once
    asked = pages.filter(F.col("fetched_at").isNotNull()).select("url", "fetched_at").distinct()
    keys = (asked.select("url", "fetched_at", _period("fetched_at").alias("period"),
                         F.posexplode(entry_keys("url", deepest[0] or 0, deepest[1] or 0)).alias("rank", "entry")))
    in_force = (keys.join(pieces, ["entry", "period"])
                    .filter((F.col("fetched_at") >= F.col("valid_from"))
                            & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))))
    decisive = (in_force.groupBy("url", "fetched_at")
                        .agg(F.min(F.struct("rank", (~F.col("allows")).alias("blocks"), "list_name", "entry", "valid_from"))
                             .alias("by")))
    joined = pages.join(decisive, ["url", "fetched_at"], "left")
    return joined.select("page_id", "url", "fetched_at", F.coalesce("by.blocks", F.lit(False)).alias("blocked"),
                         F.col("by.list_name").alias("list_name"), F.col("by.entry").alias("entry"),
                         F.col("by.valid_from").alias("listed_since"))
