"""Allow and block rules for URLs, with blocks propagated to every alias of a blocked URL.

Redirects and canonical links identify two URLs as the same page. Their connected components form alias groups,
so a blocked page cannot bypass the filter under another URL, regardless of the length of the redirect chain.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from gridflow.execution import broadcast_if_small
from gridflow.llm.components import connected_components
from gridflow.llm.urls import (
    normalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_link,
)
from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import scratch_tables, materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``, ``html``).

    A rule (``verdict``, lowercase ``host``, ``path``) matches URLs on its host and all subdomains by path prefix.
    The longest rule takes precedence, and ties go to ``allow``. A page that matches a rule gets that rule's verdict,
    so an explicit allow overrides blocked aliases. Any other page is blocked if one of its aliases is, with the
    blocking rule in ``alias_rule``; otherwise it is allowed. ``alias_group`` is the group's minimum normalised URL.

    Aliases come from the pages' canonical links and refresh tags, and from ``redirects`` (``url``, ``location``).
    They do not have to appear in ``pages``.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Null ``html`` yields
    no links, and long HTML is scanned in full. Ids are passed through, so null ids and duplicate rows are accepted.
    Rules with a null field or an unknown verdict are ignored, as are extra columns. Empty input returns no rows.
    """
    url = col("url")
    with scratch_tables(pages.sparkSession, "url-filter") as store:
        parsed = store(
            pages.select(
                "page_id",
                url,
                *_parse_url(url),
                extract_alias_links(col("html")).alias("links")
            )
        )
        links = parsed.select(url, explode("links").alias("location"))
        if redirects is not None:
            links = links.unionByName(redirects.select("url", "location"))
        links = links.select(url, resolve_link(col("location"), url).alias("location"))
        edges = store(
            links.select(
                *(struct(*_parse_url(col(name))).alias(name) for name in links.columns)
            )
        )
        components = connected_components(
            edges.select("url.address", "location.address").toDF("left", "right"), store
        )

        def with_alias_group(df: DataFrame) -> DataFrame:
            joined = df.join(
                components.withColumnRenamed("node", "address"), "address", "left"
            )
            return joined.withColumn("alias_group", coalesce("component", "address"))

        url_dfs = (
            parsed.select("host", "path", "address"),
            edges.select("url.*"),
            edges.select("location.*"),
        )
        rule_matches = store(
            _match_best_rules(reduce(DataFrame.unionByName, url_dfs), rules)
        )
        blocked_urls = with_alias_group(rule_matches.where(col("verdict") == BLOCK))
        blocked_groups = blocked_urls.groupBy("alias_group").agg(
            F.min("rule").alias("alias_rule")
        )
        enriched_pages = join_aggregate(
            with_alias_group(parsed), blocked_groups, ["alias_group"], "left"
        )
        verdicts = enriched_pages.join(
            rule_matches, ["host", "path", "address"], "left"
        ).select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce(
                "verdict", when(isnotnull("alias_rule"), BLOCK).otherwise(ALLOW)
            ).alias("verdict"),
            when(isnull("rule"), col("alias_rule")).alias("alias_rule"),
            "alias_group",
        )
        return materialize(verdicts, "url-filter")


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    return (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("address"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct URLs that match a rule, with the highest-precedence ``rule`` and its ``verdict``.

    URLs are joined on each host suffix, then on their path prefix for each distinct prefix length in that domain's
    rules. The cost therefore does not grow with the number of rules per host.
    """
    valid_rules = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "") & isnotnull("path")
    )
    valid_rules = valid_rules.select(
        "verdict", col("host").alias("domain"), col("path").alias("prefix")
    ).distinct()
    prefix_lengths = valid_rules.select(
        "domain", length("prefix").alias("length")
    ).distinct()
    max_labels = valid_rules.select(F.max(size(split("domain", r"\.")))).first()[0] or 1

    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = urls.withColumn("labels", explode(label_counts)).withColumn(
        "domain", expr("substring_index(host, '.', -labels)")
    )
    prefixes = domains.join(broadcast_if_small(prefix_lengths), "domain").withColumn(
        "prefix", left("path", "length")
    )
    matches = prefixes.join(broadcast_if_small(valid_rules), ["domain", "prefix"])
    rule = concat("domain", "prefix")
    best = F.max(
        struct(length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    )
    return (
        matches.groupBy(*urls.columns)
        .agg(best.alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )
