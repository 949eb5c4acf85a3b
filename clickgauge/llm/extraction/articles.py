"""Main-text extraction by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host use the same template, so lines that two of them share in
the same order are treated as boilerplate. Diffing misses boilerplate that varies between pages,
such as adverts, and would remove a sentence that appears in both articles. Explicit markup
therefore takes precedence, and the diff classifies all remaining lines.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    lower,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clickgauge.llm.common.frames import (
    Columns,
    add_computed_columns,
    join_aggregate,
    map_batches,
    materialize,
)
from clickgauge.llm.extraction.alignment import longest_common_subsequence
from clickgauge.llm.extraction.html_lines import extract_page_lines
from clickgauge.operators.skew import Running, find_hot_keys, with_running_aggregates

# Group 1 is the host, without user and port; group 2 is the path with its query.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_CONTENT_KEY = ["host", "digest"]
_URL_KEY = ["host", "path"]


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each ``html`` page, one block per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Each page is compared with the previous or next page in its host's path order, whichever shares
    the longer path prefix; ties go to the previous page. Pages with identical lines, or the same
    path and query, are never compared, so duplicate pages and rows keep their text.

    Null or empty HTML produces empty text, and pages are never truncated. A page with no URL, or
    the only page on its host, is cleaned using its markup alone. Ids may be null or duplicated.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    lines_schema = "lines array<struct<text: string, declared: boolean>>"
    parsed_pages = add_computed_columns(
        pages.select("page_id", "url", "html"),
        _parse_page_lines,
        lines_schema,
        source="html",
    )
    parsed_pages = parsed_pages.withColumns(
        {
            "host": lower(regexp_extract("url", _URL_PATTERN, 1)),
            "path": regexp_extract("url", _URL_PATTERN, 2),
            "digest": xxhash64("lines"),
        }
    )
    # Compare line hashes only. Parsing the pages again is cheaper than storing their text.
    page_summary = struct(
        "path",
        transform("lines", lambda line: xxhash64(line["text"])).alias("prints"),
        col("lines.declared").alias("declared"),
    )
    distinct_pages = (
        parsed_pages.filter("host != ''")
        .groupBy(*_CONTENT_KEY)
        .agg(F.min(page_summary).alias("outline"))
    )
    distinct_pages = materialize(distinct_pages.select(*_CONTENT_KEY, "outline.*"))
    template_lines = map_batches(
        join_aggregate(distinct_pages, _find_neighbour_pages(distinct_pages), _URL_KEY),
        lambda batches: map(_find_template_lines, batches),
        "host string, digest long, cut array<int>",
    )
    content_indices = array_except(
        transform("lines", lambda _, i: i), coalesce("cut", array())
    )
    text = array_join(
        transform(content_indices, lambda i: col("lines")[i]["text"]), "\n"
    )
    joined = parsed_pages.join(
        materialize(template_lines.filter("size(cut) > 0")), _CONTENT_KEY, "left"
    )
    return joined.select("page_id", "url", text.alias("text"))


def _parse_page_lines(pages: pa.Array) -> Columns:
    return [[extract_page_lines(html) for html in pages.to_pylist()]]


def _find_neighbour_pages(distinct_pages: DataFrame) -> DataFrame:
    """Return the ``path`` and line hashes (``prints``) of each URL's neighbours in path order."""
    urls = materialize(
        distinct_pages.groupBy(*_URL_KEY).agg(F.min("prints").alias("prints"))
    )
    page = struct("path", "prints")
    hot_hosts = find_hot_keys(urls, ["host"], fraction=1.0)
    with_previous = with_running_aggregates(
        urls, ["host"], [col("path")], {"before": Running(F.max, page)}, hot_hosts
    )
    symmetric_pairs = array(
        struct("path", col("before").alias("neighbour")),
        struct("before.path", page.alias("neighbour")),
    )
    return (
        with_previous.filter("before IS NOT NULL")
        .select("host", inline(symmetric_pairs))
        .groupBy(*_URL_KEY)
        .agg(sort_array(collect_list("neighbour")).alias("neighbours"))
    )


def _find_template_lines(batch: pa.RecordBatch) -> Columns:
    """Return the indices of undeclared lines that each page shares with its nearest neighbour."""
    template_indices = []
    for page in batch.select(
        ["path", "prints", "declared", "neighbours"]
    ).to_struct_array():
        path, line_hashes, is_declared, neighbours = page.as_py().values()
        nearest = max(
            neighbours,
            key=lambda neighbour: len(commonprefix([path, neighbour["path"]])),
        )
        shared_indices = longest_common_subsequence(
            *(np.array(hashes, np.int64) for hashes in (line_hashes, nearest["prints"]))
        )
        template_indices.append([i for i in shared_indices if not is_declared[i]])
    return batch["host"], batch["digest"], template_indices
