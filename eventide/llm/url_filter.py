"""Allow and block rules for URLs, carried over to the aliases of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.stage import staged
from eventide.operators.sizing import broadcast_if_small

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lowered; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host to the next ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def plain_form(url: Column) -> Column:
    """What a URL and its usual redirects share: the host without ``www.`` or ``m.`` and
    the path without an index page, ``.html`` or a last slash; scheme, fragment and
    campaign parameters (``utm_...``, ``ref``) count for nothing, other parameters do."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~F.rlike(p, F.lit("^(utm_.*|ref=.*|)$"))), "&")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    return F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), path, F.lit("?"), kept)


def resolved(target: Column, source: Column) -> Column:
    """The whole address of a link ``target`` on the page ``source``, as browsers read it.

    A target may leave out the scheme, the host, the folder or the whole path; steps like
    ``..`` are taken. Null for other schemes (``mailto:``), and without a host in either.
    """
    site, page = F.regexp_extract(source, r"^[\s\S]*?://[^/?#]*", 0), path_of(source)
    query = F.regexp_extract(source, r"^[^?#]*(\?[^#]*)", 1)
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*([\s\S]*)", 1)
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_extract(page, r"^[\s\S]*/", 0), path))
    steps = F.split(F.regexp_replace(full, r"^/", ""), "/", -1)
    # A last step of dots names a folder, so it leaves an empty name behind.
    steps = F.when(F.element_at(steps, -1).isin(".", ".."), F.array_append(steps, F.lit(""))).otherwise(steps)
    taken = F.aggregate(steps, F.expr("cast(array() as array<string>)"), lambda done, step: F.when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step)))
    return (F.when(F.rlike(target, F.lit("(?i)^[a-z][a-z0-9+.-]*://")), target)
            .when(F.rlike(target, F.lit("(?i)^[a-z][a-z0-9+.-]*:")) | (site == ""), None)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(path == "", F.concat(site, page, F.when(rest.startswith("?"), rest).otherwise(F.concat(query, rest))))
            .otherwise(F.concat(site, F.lit("/"), F.array_join(taken, "/"), rest)))


def declared_targets(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)``: where pages say that they live, by a canonical link or a
    refresh to another address, each as its whole address."""
    tags = F.regexp_extract_all(html_col, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    telling = F.filter(tags, lambda t: F.rlike(t, F.lit(r"""(?i)\brel\s*=\s*["']?canonical\b|\bhttp-equiv\s*=\s*["']?refresh\b""")))
    links = pages.where(F.col(url_col).isNotNull() & F.col(html_col).isNotNull()).select(F.col(url_col).alias("source"), F.explode(telling).alias("tag"))
    to = F.regexp_extract("tag", r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^"'>\s]+)""", 1)
    return links.select("source", to.alias("to")).where("to != ''").select(
        "source", resolved(F.col("to"), F.col("source")).alias("target")).where("target is not null")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (host, path) with the longest rule that fits: ``rule`` and ``own`` verdict.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the path
    starts with the rule's. Of equally long rules one that allows wins.
    """
    labels = F.split("host", r"\.", -1)
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    table = rules.select(F.col("host").alias("at"), F.col("path").alias("under"), F.col("verdict").alias("own"))
    fit = urls.select("host", "path", F.explode(above).alias("at")).join(broadcast_if_small(table), "at").where(F.startswith("path", "under"))
    rank = F.struct(F.length("at") + F.length("under"), F.col("own") == "allow", F.concat("at", "under").alias("rule"), "own")
    return fit.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.own")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``url_col``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``alias_of``.

    A URL that a rule fits gets that rule's verdict. Any other gets that of its aliases:
    ``allow`` if a rule allows one of them, else ``block`` if a rule blocks one, else
    ``allow``. Aliases are URLs of one plain form, and those connected through
    ``redirects`` (source, target), canonical links and refreshes, over any number of
    steps. ``alias_of`` is the smallest plain form among them.

    Pages without a URL, or whose URL has no ``://``, have an empty host and path and no
    aliases; they are allowed. Repeated rows each get a row. Other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                        F.when(F.contains(url_col, F.lit("://")), plain_form(F.col(url_col))).alias("plain"))
    ties = declared_targets(pages, url_col, html_col)
    if redirects is not None:
        ties = ties.unionByName(redirects.toDF("source", "target"))
    groups = connected_components(ties.select(plain_form(F.col("source")).alias("a"), plain_form(F.col("target")).alias("b")))
    best = fitting_rules(urls.where("host != ''").select("host", "path").distinct(), rules)
    judged = staged(urls.join(best, ["host", "path"], "left").join(groups.withColumnRenamed("node", "plain"), "plain", "left")
                    .withColumn("alias_of", F.coalesce("component", "plain")), "url-verdicts")
    spread = judged.where("alias_of is not null and own is not null").groupBy("alias_of").agg(F.min("own").alias("spread"))  # allow sorts first
    return judged.join(staged(spread, "url-groups"), "alias_of", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "host", "path", "rule",
        F.coalesce("own", "spread", F.lit("allow")).alias("verdict"), "alias_of")
