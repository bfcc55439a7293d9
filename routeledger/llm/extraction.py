"""Main text extraction from web pages, using per-host consensus on the article's DOM path.

A single page can be misleading: its comments may be longer than its article and lack a descriptive
name. However, pages on the same host share a few templates. Each page therefore scores its
containers and votes on their paths, votes are aggregated by host, and every page is parsed again
with its host's hints: article paths, boilerplate paths, and notices that recur within articles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.llm.article import BESIDE, BEST, HostHints, ScoredPage, extract_article
from routeledger.llm.batches import batched_udf
from routeledger.llm.documents import whole_text
from routeledger.operators.joins import join_lookup
from routeledger.session import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_VOTES_SCHEMA = "array<struct<path string, place string, digest long, story long>>"


@dataclass(frozen=True)
class ConsensusConfig:
    """Support thresholds for host hints.

    A path must appear on at least `least_share` of a host's pages; pages with rarer templates are
    scored independently. To count as boilerplate or as a notice, a container must also be
    classified that way on at least `least_pages` pages.
    """

    least_share: float = 0.1
    least_pages: int = 3


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract(whole_text("url"), _HOST, 1)), F.lit(""))
    return pages.select(
        "page_id", "url", host.alias("host"), whole_text("html").alias("html")
    )


def _path_counts(pages: DataFrame) -> DataFrame:
    """Per host and path, count pages by `place` and find the text shared by the most `stories`."""

    def count_pages(place: str) -> Column:
        return F.sum(
            F.when(F.col("place") == place, F.col("pages")).otherwise(0)
        ).alias(place)

    vote_udf = batched_udf(lambda: lambda html: ScoredPage(html).votes(), _VOTES_SCHEMA)
    votes = (
        _with_host(pages)
        .filter("host IS NOT NULL")
        .select("host", F.inline(vote_udf("html")))
    )
    text_counts = votes.groupBy("host", "path", "place", "digest").agg(
        F.count("*").alias("pages"), F.count_distinct("story").alias("stories")
    )
    return text_counts.groupBy("host", "path").agg(
        F.sum("pages").alias("pages"),
        count_pages(BEST),
        count_pages(BESIDE),
        F.max(F.struct("stories", "digest")).alias("commonest"),
    )


def build_host_hints(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return sorted article `paths`, boilerplate paths (`beside`) and `notices` for each `host`.

    Votes are partially aggregated before the shuffle. Each list is bounded by the average number
    of paths per page divided by `least_share`, so a host may have any number of pages.
    """

    def is_frequent(count_col: str) -> Column:
        return F.col(count_col) >= config.least_share * F.col("turnout")

    def has_consensus(count_col: str) -> Column:
        is_majority = 2 * F.col(count_col) > F.col("pages")
        return (
            is_frequent(count_col)
            & is_majority
            & (F.col(count_col) >= config.least_pages)
        )

    def collect_sorted(column: str, condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col(column))))

    counts = materialize(_path_counts(pages), "path-votes")
    host_totals = counts.groupBy("host").agg(F.sum(BEST).alias("turnout"))
    return (
        join_lookup(counts, host_totals, ["host"])
        .filter(is_frequent("pages"))
        .groupBy("host")
        .agg(
            collect_sorted("path", is_frequent(BEST) & ~has_consensus(BESIDE)).alias(
                "paths"
            ),
            collect_sorted("path", has_consensus(BESIDE)).alias("beside"),
            collect_sorted(
                "commonest.digest", has_consensus("commonest.stories")
            ).alias("notices"),
        )
    )


def extract_main_text(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text`, `n_chars` and `path`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Markup is parsed with no size or depth limit. A page with null `html` or no
    article yields empty text and a null path, and score ties go to the first container. Pages with
    no host are scored independently. Duplicate rows each vote and each produce an output row, ids
    may be null, other columns are ignored, and empty input yields no rows.

    Pages are not shuffled as long as the hints are small enough for Spark to broadcast. Otherwise
    they are shuffle-joined on host, and adaptive query execution splits skewed hosts.
    """

    def extract_page(html: str, *hint_fields: list | None) -> tuple[str, str | None]:
        return extract_article(
            html, HostHints(*(values or () for values in hint_fields))
        )

    hints = materialize(build_host_hints(pages, config), "host-advice")
    main = batched_udf(lambda: extract_page, "text string, path string")(
        "html", *HostHints._fields
    )
    return (
        _with_host(pages)
        .join(hints, "host", "left")
        .withColumn("main", main)
        .selectExpr(
            "page_id",
            "url",
            "main.text",
            "bigint(length(main.text)) AS n_chars",
            "main.path",
        )
    )
