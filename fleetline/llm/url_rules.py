"""Allow and block rules for web addresses that also reach their aliases.

A rule names a host and a path prefix and holds for subdomains too; the longest
rule that fits decides. An address without a rule takes the verdict of the
addresses it redirects to, is redirected from or shares a canonical link with:
one allowed alias allows it, else one blocked alias blocks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.components import connected_components
from fleetline.llm.storage import written
from fleetline.llm.text import ascii_lower, unused

#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"
_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """From ``://`` to the path, query or fragment, lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the host's end to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """What equivalent spellings of an address share: no scheme, www., fragment, tracking or final slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")), "&")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(kept != "", F.concat_ws("?", page, kept)).otherwise(page)


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.array_append(kept, part))

    folder = F.when(path.rlike(r"(?:^|/)\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    return F.array_join(F.aggregate(F.split(folder, "/"), F.array().cast("array<string>"), step), "/")


def resolved(target: Column, base: Column) -> Column:
    """The whole address that a link's ``target`` means on the page at ``base``; null if it leads to no other page."""
    scheme = F.regexp_extract(base, r"^([^:/?#]+):", 1)
    site = F.concat(scheme, F.lit("://"), url_host(base))
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    own = F.when(url_path(base) == "", "/").otherwise(url_path(base))
    return (
        F.when(target.rlike("^(?:#|$)"), None)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(target.startswith("/"), F.concat(site, _without_dots(path), rest))
        .when(target.startswith("?"), F.concat(site, own, target))
        .otherwise(F.concat(site, _without_dots(F.concat(F.regexp_extract(own, "^.*/", 0), path)), rest))
    )


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): canonical links and immediate redirects that the pages' own markup declares.

    Targets may be relative to the page, and may spell ``&`` as an entity.
    """
    target = lambda pattern: F.regexp_replace(F.regexp_extract(html, pattern, 1), "&(?:amp|#38|#x26);", "&")
    targets = F.array(*[resolved(target(p), F.col(url)) for p in (_LINK, _REFRESH)])
    return pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where("target IS NOT NULL")


def fitting_rules(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(url, rule, action) for the different ``urls`` (url) to which a rule applies.

    ``rules`` are (action, host with path) such as ("block", "example.org/es/").
    Each host looks for rules under its own name and those of its parents.
    """
    session = urls.sparkSession
    table = session.range(1).select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("action"), F.lit(r).alias("rule")) for a, r in rules])
            if rules
            else F.array().cast("array<struct<action:string,rule:string>>")
        ).alias("r")
    )
    table = table.select(
        F.col("r.action").alias("action"),
        F.col("r.rule").alias("rule"),
        ascii_lower(F.regexp_extract("r.rule", r"^([^/]*)", 1)).alias("parent"),
        F.regexp_extract("r.rule", r"^[^/]*(.*)$", 1).alias("prefix"),
    )
    labels = F.split(url_host(F.col("url")), r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    sought = urls.select("url", url_path(F.col("url")).alias("path"), F.explode(parents).alias("parent"))
    fits = sought.join(table, "parent").where(F.col("path").startswith(F.col("prefix")))
    rank = F.struct(F.length("rule").alias("long"), (F.col("action") == "allow").alias("allow"), "rule", "action")
    best = fits.groupBy("url").agg(F.max(rank).alias("best"))
    return best.select("url", F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    links: DataFrame,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` (source, target) are redirects and canonical links between
    addresses; an address in them need not be a page. Null addresses and those
    without ``://`` have an empty host, no rule and the ``default`` verdict.
    Of two equally long rules, one that allows comes first.
    """
    known = links.select(F.explode(F.array("source", "target")).alias("url")).unionByName(pages.select(F.col(url).alias("url")))
    urls = known.where("url IS NOT NULL").distinct()
    judged = urls.join(fitting_rules(urls, rules), "url", "left").withColumn("key", alias_key(F.col("url")))
    judged = written(judged, "url-rules")
    groups = connected_components(links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b")))
    grouped = judged.join(groups, F.col("key") == F.col("node"), "left").select(
        "url", "rule", "action", F.when(url_host(F.col("url")) != "", F.coalesce("component", "key")).alias("component")
    )
    allowed = F.max((F.col("action") == "allow").cast("int"))
    verdicts = grouped.where("action IS NOT NULL").groupBy("component").agg(
        F.when(allowed == 1, "allow").otherwise("block").alias("shared")
    )
    decided = grouped.join(verdicts, "component", "left").select(
        F.col("url").alias("_url"), "rule", F.coalesce("action", "shared", F.lit(default)).alias("verdict")
    )
    rest = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    judged_url = unused("_url", rest)
    decided = decided.withColumnRenamed("_url", judged_url)
    return pages.select(*rest).join(decided, F.col(url) == F.col(judged_url), "left").select(
        *rest,
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
