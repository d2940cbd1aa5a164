"""Main text extraction from web pages, using per-host template consensus.

Single-page heuristics can fail, e.g. when a long discussion follows a short article. Pages on the same host share
a few templates, so each page votes for the DOM path of its best container, and text is then extracted using the
paths selected for the host. The same votes identify boilerplate inside the selected container: candidate blocks,
such as link lists, that appear unchanged alongside many different articles.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattyard.llm.frames import SkewJoiner, map_text_batches, sanitized_text
from wattyard.llm.page import NUMBER, WILDCARD, Page
from wattyard.llm.text import slice_batches
from wattyard.session import materialize

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2
#: A candidate block is boilerplate if it appears in this many distinct articles and also meets the minimum vote share.
MIN_REPEATS = 5
#: Broadcast the host paths table up to this size to avoid shuffling the pages.
BROADCAST_BYTES = 32 << 20
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def host_of(url: str | Column) -> Column:
    """Return the lowercase host name of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def _page_votes(pages: pa.Array) -> dict:
    """Return each page's best ``path``, with digests of its ``article`` and boilerplate candidates (``doubtful``)."""
    rows = []
    for page in map(Page, pages.to_pylist()):
        path = page.best_path()
        rows.append((path, *page.digests(path)) if path else (None, None, []))
    return dict(zip(("path", "article", "doubtful"), zip(*rows)))


def select_host_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return each ``host``, its number of ``pages``, and the ``paths`` that meet ``min_votes`` and ``min_share``.

    A page votes for both the exact and wildcard forms of its best path. This keeps ``col-8`` distinct from ``col-4``
    when a host always uses it, while ``post-17`` and ``post-18`` pool their votes. Paths are ordered exact first,
    then by descending votes, then by name. Pages without text or a host do not vote. ``repeated`` holds the digests
    of the host's boilerplate blocks.
    """
    host_pages = pages.select(host_of("url").alias("host"), sanitized_text("html"))
    votes = materialize(
        map_text_batches(
            host_pages, _page_votes, "path string, article long, doubtful array<long>"
        ),
        "ballots",
    )
    hosts = votes.groupBy("host").agg(
        F.count("*").alias("pages"), F.count("path").alias("voters")
    )
    top_paths = (
        votes.dropna()
        .withColumn(
            "path",
            F.explode(
                F.array_distinct(
                    F.array("path", F.regexp_replace("path", NUMBER, WILDCARD))
                )
            ),
        )
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= min_votes)
        # Lower-ranked paths cannot reach min_share, and Spark applies this limit before shuffling paths by host.
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("host").orderBy(F.desc("votes"), "path")
            ),
        )
        .filter(F.col("rank") <= int(2 / min_share))
        .groupBy("host")
        .agg(
            F.collect_list(
                F.struct(F.col("path").contains(WILDCARD), "rank", "votes", "path")
            ).alias("leading")
        )
    )
    selected_paths = F.filter(
        F.array_sort("leading"),
        lambda path: path["votes"] >= min_share * F.col("voters"),
    )["path"]
    candidate_blocks = (
        votes.dropna().withColumn("part", F.explode("doubtful")).groupBy("host", "part")
    )
    frequent_blocks = candidate_blocks.agg(
        F.count_distinct("article").alias("articles")
    ).filter(F.col("articles") >= MIN_REPEATS)
    boilerplate = (
        SkewJoiner(hosts, "host", "pages")
        .join(frequent_blocks, hosts, spread_by="part")
        .filter(F.col("articles") >= min_share * F.col("voters"))
        .groupBy("host")
        .agg(F.collect_list("part").alias("repeated"))
    )
    joined = hosts.join(top_paths, "host", "left").join(boilerplate, "host", "left")
    return joined.select("host", "pages", selected_paths.alias("paths"), "repeated")


def _extract(
    html: str, host_paths: Sequence[str], boilerplate: Collection[int]
) -> tuple[str, str | None, bool]:
    """Return a page's text, the path it was extracted from, and whether that path came from ``host_paths``."""
    page = Page(html)
    matched_paths = [path for path in host_paths if page.matches(path)]
    # If the exact container exists but is empty, do not fall back to its siblings through the wildcard path.
    shadowed_paths = {
        re.sub(NUMBER, WILDCARD, path)
        for path in matched_paths
        if re.search(NUMBER, path)
    }
    for path in matched_paths:
        if path not in shadowed_paths and (text := page.text(path, boilerplate)):
            return text, path, True
    if matched_paths:
        return "", matched_paths[0], True
    fallback_path = page.best_path()
    return (
        page.text(fallback_path, boilerplate) if fallback_path else "",
        fallback_path,
        False,
    )


def extract_by_paths(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Extract like :func:`extract_main_text`, using stored :func:`select_host_paths` output for these or earlier pages."""
    host_pages = pages.select(
        "page_id", "url", host_of("url").alias("host"), sanitized_text("html")
    )
    estimated_bytes = (
        hosts.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 100)).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        joined = host_pages.join(F.broadcast(hosts), "host", "left")
    else:
        joined = SkewJoiner(hosts, "host", "pages").join(
            host_pages, hosts, spread_by=F.struct("page_id", "url"), how="left"
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = zip(
                *(batch[name].to_pylist() for name in ("text", "paths", "repeated"))
            )
            texts, paths, by_consensus = zip(
                *(
                    _extract(html, host_paths or [], set(boilerplate or []))
                    for html, host_paths, boilerplate in rows
                )
            )
            added_columns = {
                "text": texts,
                "path": pa.array(paths, pa.string()),
                "by_consensus": by_consensus,
            }
            yield pa.RecordBatch.from_pydict(
                {"page_id": batch["page_id"], "url": batch["url"]} | added_columns
            )

    added_schema = StructType.fromDDL("text string, path string, by_consensus boolean")
    schema = StructType([*host_pages.select("page_id", "url").schema, *added_schema])
    extracted = joined.select("page_id", "url", "text", "paths", "repeated").mapInArrow(
        extract, schema
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) as n_chars",
        "path",
        "by_consensus",
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars``, and the ``path`` the text was extracted from.

    Text comes from the first host path with non-empty content. If host paths match but are all empty, the page has no
    article. A page with no matching path, or no host, falls back to its own best container with ``by_consensus`` set to
    false. Null or empty ``html`` gives empty text. Long, deeply nested, malformed or truncated markup is parsed in full.
    Paths with equal votes are tried in name order. Duplicate rows each vote and each produce an output row, a null
    ``page_id`` is passed through, and empty input gives empty output.
    """
    return extract_by_paths(pages, materialize(select_host_paths(pages), "paths"))
