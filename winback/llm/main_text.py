"""Extract the main text from web pages, using the most common layouts of each host.

Scoring a single page is unreliable, for example when its comments outweigh a short article. Instead, each page votes
for the path of its best container, Spark aggregates the votes per host, and text is extracted from the top paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from winback.llm.corpus import (
    sanitize_text,
    unique_column_name,
    expand_struct,
    with_lookup,
)
from winback.llm.page_layout import Page
from winback.plans.execution import materialize
from winback.plans.joins import top_per_key

_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "content_path": pa.string()})


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return ``(host, paths)``: the paths with at least ``min_votes`` votes and ``min_share`` of their host's votes.

    A host can have several layouts, and therefore several paths. They are ordered by descending vote count, with ties
    broken by path. Votes are partially aggregated before the shuffle, so large hosts do not cause skew.
    """

    def find_best_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [Page(markup.as_py()).best_path() for markup in batch], pa.string()
            )

    page_votes = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).filter("host IS NOT NULL")
    page_votes = page_votes.select(
        "host", arrow_udf(find_best_paths, "string")("html").alias("path")
    )
    vote_counts = materialize(
        page_votes.groupBy("host", "path").count(), "votes"
    ).filter("path IS NOT NULL")
    # At most 1 / min_share paths per host can reach the minimum share.
    top_paths = top_per_key(
        vote_counts, ["host"], [desc("count"), "path"], int(1 / min_share)
    )
    with_totals = top_paths.join(
        vote_counts.groupBy("host").agg(F.sum("count").alias("total")), "host"
    )
    selected = with_totals.filter(
        (col("count") >= min_votes) & (col("count") >= min_share * col("total"))
    )
    return selected.groupBy("host").agg(
        sort_array(collect_list(struct("place", "path")))["path"].alias("paths")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the article ``text`` and its source ``content_path`` to pages with ``url`` and ``html`` columns.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined by
    ``\\n``. A page with no host, or with none of its host's content paths, falls back to its own best container. Null
    or empty markup gives an empty text and a null path. Duplicate rows each count as a vote and are preserved.

    ``paths`` is a saved result of ``select_content_paths``; by default it is computed from ``pages``. Spark broadcasts
    that table if its files are small, and otherwise shuffles the pages and splits skewed hosts.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for markups, path_lists in batches:
            results = (
                Page(markup.as_py()).main_text(host_paths.as_py() or ())
                for markup, host_paths in zip(markups, path_lists)
            )
            yield pa.array(results, _EXTRACTION_TYPE, size=len(markups))

    paths = (
        materialize(select_content_paths(pages), "host-paths")
        if paths is None
        else paths
    )
    paths_col = unique_column_name(pages, "paths")
    joined = with_lookup(
        pages,
        _extract_host(),
        paths.select("host", "paths"),
        lambda row: {paths_col: row["paths"]},
    )
    extract_udf = arrow_udf(extract_batches, "text string, content_path string")
    return expand_struct(joined, extract_udf(sanitize_text("html"), paths_col)).drop(
        paths_col
    )


def _extract_host() -> Column:
    host = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return nullif(host, lit(""))
