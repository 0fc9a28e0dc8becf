"""URL filtering by dated block lists.

A list's additions and removals become the periods in which each pattern was in force, and
every capture is judged by the patterns in force when it was fetched.  Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def in_force(changes: DataFrame) -> DataFrame:
    """One row per list and pattern with the periods in which the pattern was on the list.

    ``changes``: list_name, pattern, changed_at, listed (true: added, false: removed).  A pattern is a
    host, which covers its subdomains, or a host and path, which covers all below it.  A period ends at
    the removal, or is open (NULL).  Of changes at the same instant, a removal wins; changes with a NULL
    pattern, time or action are ignored.
    """
    known = changes.where("pattern is not null and changed_at is not null and listed is not null")
    known = known.groupBy("list_name", F.lower(F.rtrim(F.col("pattern"), F.lit("/"))).alias("pattern"), "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = known.withColumn("before", F.lag("listed").over(order)).where("before is null or before != listed")
    periods = turns.withColumn("until", F.lead("changed_at").over(order)).where("listed")
    return periods.groupBy("list_name", "pattern").agg(F.array_sort(F.collect_list(F.struct(F.col("changed_at").alias("since"), "until"))).alias("periods"))


def url_patterns(url: Column) -> Column:
    """Every pattern that would cover ``url``: its host, the parent domains, and host with each leading path."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(bare, "/", 1), r":\d*$|\.(?=:|$)", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    steps = F.filter(F.split(F.substring(bare, F.length(F.substring_index(bare, "/", 1)) + 2, F.length(bare)), "/"), lambda s: s != "")
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, n), "/")))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Whether each row of ``captures`` (the id, url, fetched_at) was on a list when it was fetched.

    A NULL url or time is on no list.  Returns the id, ``url``, ``fetched_at``, ``blocked`` and ``matches``
    (list and pattern, sorted).  Rows that share id, url and time give one row each.
    """
    rows = captures.select(F.col(id_col).alias("id"), "url", "fetched_at").groupBy("id", "url", "fetched_at").agg(F.count("*").alias("times"))
    asked = rows.where("fetched_at is not null").select("*", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = F.exists("periods", lambda p: (p["since"] <= F.col("fetched_at")) & (p["until"].isNull() | (F.col("fetched_at") < p["until"])))
    hits = asked.join(in_force(changes), "pattern").where(active)
    matches = hits.groupBy("id", "url", "fetched_at").agg(F.array_sort(F.collect_set(F.struct("list_name", "pattern"))).alias("matches"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("id", "url", "fetched_at")]
    judged = rows.alias("r").join(matches.alias("m"), same, "left").select("r.*", "m.matches")
    return judged.select(
        F.col("id").alias(id_col), "url", "fetched_at", F.col("matches").isNotNull().alias("blocked"), F.coalesce("matches", F.array().cast("array<struct<list_name:string,pattern:string>>")).alias("matches"), F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("copy")
    ).drop("copy")
