"""Main-text extraction by diffing each page against its nearest neighbour on the same host.

Pages with similar paths share a template, so the longest common subsequence of their lines is
treated as template content and removed. Markup overrides the diff in two cases: paragraphs and
headings inside a marked-up article are kept even if the neighbour also has them, and marked-up
boilerplate such as a rotating advert is removed even if the neighbour lacks it. Sorting and pairing
use only line hashes, and a large host is split across many tasks.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.llm.alignment import longest_common_subsequence
from commonpot.llm.arrays import lengths_to_offsets, to_list_array
from commonpot.llm.frames import skew_aware_join, materialize, sanitize_text
from commonpot.llm.html_lines import LineRole, extract_lines
from commonpot.llm.words import hash_spans, iter_text_blocks, get_utf8_buffer
from commonpot.operators.sequences import Sequences, next_value, previous_non_null

_PARSED_SCHEMA = "page_id long, url string, lines array<string>, hashes array<long>, roles array<tinyint>"
_DIFF_SCHEMA = "layout binary, copies long, neighbour_id long, shared array<int>"

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"
_PAGE_BATCH_SIZE = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row of `page_id`, `url` and `html`.

    Returns one row per input row: `page_id`, `url`, the article's `blocks` in page order, the
    `neighbour_id` of the page it was compared with, and `n_shared`, the number of shared lines
    removed.

    Null or empty HTML yields no blocks. A page is never compared with another fetch of the same
    URL or with a page that contains all of its text. Ties between neighbours go to the preceding
    page. Pages without a host or a neighbour fall back to markup-only extraction. IDs may be null
    or duplicated.
    """
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("text"),
    )
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    layout_hash = F.unhex(
        F.md5(F.to_json(F.struct(host.alias("host"), "hashes", "roles")))
    )
    parsed_df = materialize(
        input_df.mapInArrow(_parse_pages, _PARSED_SCHEMA).withColumn(
            "layout", layout_hash
        )
    )

    # Deduplicate pages with identical lines and roles per host so they are diffed only once.
    page = F.struct(_path().alias("path"), "page_id", "hashes", "roles")
    layouts_df = (
        parsed_df.where(host != "")
        .groupBy(host.alias("host"), "layout")
        .agg(F.min(page).alias("page"), F.count("*").alias("copies"))
        .withColumn("path", F.col("page.path"))
    )
    neighbour = F.col("page").dropFields("roles")
    with_neighbours = Sequences.of(layouts_df, ["host"], ["path", "layout"]).look(
        before=previous_non_null(neighbour), after=next_value(neighbour)
    )
    diffs_df = materialize(
        with_neighbours.rows.drop("host", "path").mapInArrow(_diff_pages, _DIFF_SCHEMA)
    )

    shared_positions = F.coalesce("shared", F.array().cast("array<int>"))
    unshared_positions = F.array_except(
        F.transform("roles", lambda _, i: i), shared_positions
    )
    kept_positions = F.filter(
        unshared_positions, lambda i: F.col("roles")[i] != LineRole.FURNITURE.value
    )
    return skew_aware_join(
        parsed_df.drop("hashes"), diffs_df, "layout", "copies", "left"
    ).select(
        "page_id",
        "url",
        F.transform(kept_positions, lambda i: F.col("lines")[i]).alias("blocks"),
        "neighbour_id",
        F.size(shared_positions).cast("long").alias("n_shared"),
    )


def _path() -> Column:
    """Extract the URL path and query, stripping tracking parameters and trailing separators."""
    cleaned_path = F.regexp_replace(
        F.regexp_extract("url", _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
    )
    return F.rtrim(cleaned_path, F.lit("?&/"))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        pages = [extract_lines(html) for html in block["text"].to_pylist()]
        page_offsets = lengths_to_offsets([len(page) for page in pages])
        lines = pa.array([text for page in pages for text, _ in page], pa.string())
        roles = np.array([role for page in pages for _, role in page], np.int8)
        buffer, line_offsets = get_utf8_buffer(lines)
        hashes = hash_spans(buffer, line_offsets[:-1], np.diff(line_offsets)).view(
            np.int64
        )
        columns = {"lines": lines, "hashes": hashes, "roles": roles}
        yield pa.record_batch(
            {"page_id": block["page_id"], "url": block["url"]}
            | {
                name: to_list_array(page_offsets, values)
                for name, values in columns.items()
            }
        )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            chunk = batch.slice(start, _PAGE_BATCH_SIZE)
            triples = zip(
                *(chunk[name].to_pylist() for name in ("page", "before", "after"))
            )
            neighbour_ids, shared_positions = zip(
                *(_find_shared_lines(*triple) for triple in triples)
            )
            yield pa.record_batch(
                {
                    "layout": chunk["layout"],
                    "copies": chunk["copies"],
                    "neighbour_id": pa.array(neighbour_ids, pa.int64()),
                    "shared": pa.array(shared_positions, pa.list_(pa.int32())),
                }
            )


def _find_shared_lines(
    page: dict, *neighbours: dict | None
) -> tuple[int | None, list[int]]:
    """Return the nearest eligible neighbour's ID and the positions of shared lines to remove."""
    candidates = [
        other for other in neighbours if other and other["path"] != page["path"]
    ]
    candidates.sort(key=lambda other: -len(commonprefix([other["path"], page["path"]])))
    hashes = np.array(page["hashes"], np.int64)
    roles = page["roles"]
    text_positions = {i for i, role in enumerate(roles) if role != LineRole.FURNITURE}
    for other in candidates:
        lcs_positions = longest_common_subsequence(
            hashes, np.array(other["hashes"], np.int64)
        ).tolist()
        if not text_positions.issubset(lcs_positions):
            return other["page_id"], [
                i for i in lcs_positions if roles[i] != LineRole.PROSE
            ]
    return None, []
