"""URL filter: block and allow rules, carried over to a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.work import ready, saved
from rillet.session import read_table

# (verdict, host, path prefix); a rule also fits the subdomains of its host.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_LINK_TAG = r"(?is)<link\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh[^>]*>"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as ``struct<size, rule, verdict>``; null if none does.

    A rule's length is that of host and path prefix together; of equally long
    rules the one whose text sorts last wins.
    """
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *fits))


def same_address(url: Column) -> Column:
    """One spelling for addresses that name the same resource.

    Leaves out the scheme, the fragment and ``utm_`` parameters, and writes the
    host in lower case; empty for a text that is no URL.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    parameters = F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")
    return F.when(url_host(url) == "", F.lit("")).otherwise(F.concat(url_host(url), url_path(url), parameters))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` segments carried out."""
    parts = F.split(path, "/")
    steps = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        F.array().cast("array<string>"),
        lambda at, step: F.when(step == ".", at)
        .when(step == "..", F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))))
        .otherwise(F.concat(at, F.array(step))),
    )
    return F.concat(F.lit("/"), F.array_join(walked, "/"))


def full_url(target: Column, page: Column) -> Column:
    """Where a link ``target`` leads from the address ``page``, whose scheme, host and folder it may leave out."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(url_path(page), r"(?s)^.*/", 0)
    place = F.when(path == "", url_path(page)).otherwise(
        _without_dots(F.when(path.startswith("/"), path).when(folder == "", F.concat(F.lit("/"), path)).otherwise(F.concat(folder, path)))
    )
    return (
        F.when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), page)
        .otherwise(F.concat(site, place, F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges ``page, alias`` between addresses: canonical links and immediate redirects in the markup."""
    canonical = F.filter(
        F.regexp_extract_all("html", F.lit(_LINK_TAG), F.lit(0)),
        lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical"),
    )
    targets = F.concat(
        F.transform(canonical, lambda tag: F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(
            F.regexp_extract_all("html", F.lit(_REFRESH_TAG), F.lit(0)),
            lambda tag: F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
        ),
    )
    found = pages.select("url", F.explode(targets).alias("target"))
    alias = full_url(F.regexp_replace("target", "&amp;", "&"), F.col("url"))
    return found.select(same_address(F.col("url")).alias("page"), same_address(alias).alias("alias")).where(
        (F.col("page") != "") & (F.col("alias") != "")
    )


def filter_urls(
    pages: DataFrame, redirects: DataFrame | None = None, rules: tuple[tuple[str, str, str], ...] = RULES
) -> DataFrame:
    """Judge the address of every page: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. A page that no rule fits is blocked if a
    rule blocks one of its aliases, and allowed otherwise; an allow rule on a page
    always outweighs blocked aliases. Aliases are the addresses connected with it
    through redirects and canonical links: those in the pages' markup, those in
    ``redirects`` (columns ``from_url, to_url``) if given, and other spellings of
    one address (scheme, fragment, tracking parameters).

    A null url, or one without ``://``, has empty host and path, fits no rule and
    has no alias: it is allowed. Null html has no links. Repeated rows each get
    their own result; other columns are ignored; no pages give no rows.
    """
    url = F.col("url")
    judged = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        same_address(url).alias("address"),
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(
            redirects.select(
                same_address(F.col("from_url")).alias("page"),
                same_address(full_url(F.col("to_url"), F.col("from_url"))).alias("alias"),
            )
        )
    groups = connected_components(saved(links.where((F.col("page") != "") & (F.col("alias") != "")), "links"))
    # Every address of a group with its root; an address outside all links is its own group.
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    known = judged.select("address", "fit").unionByName(
        groups.select(F.col("node").alias("address"), _address_rule(F.col("node"), rules).alias("fit"))
    )
    blocked = (
        known.where((F.col("fit.verdict") == "block") & (F.col("address") != ""))
        .select("address")
        .distinct()
        .join(groups.withColumnRenamed("node", "address"), "address", "left")
        .select(F.coalesce("component", "address").alias("root"))
        .distinct()
    )
    aliases = (
        groups.join(blocked, F.col("component") == F.col("root"), "left_semi")
        .select(F.col("node").alias("address"))
        .unionByName(blocked.select(F.col("root").alias("address")))
        .distinct()
        .withColumn("alias_blocked", F.lit(True))
    )
    open_pages = judged.join(aliases, "address", "left")
    return open_pages.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("alias_blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def _address_rule(address: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    full = F.concat(F.lit("x://"), address)
    return matching_rule(url_host(full), url_path(full), rules)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every url of ``pages``."""
    return filter_urls(read_table(ready(spark), tables_dir, "pages"))
