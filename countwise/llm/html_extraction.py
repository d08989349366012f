"""Extract the main text of web pages by majority vote among pages from the same host.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Instead,
each page votes for its highest-scoring container, votes are aggregated by host and path, and a
second pass extracts the text using the content paths selected for each host.

Null HTML is treated as an empty page. Pages with no parseable host are grouped together. Duplicate
rows each vote and each produce a result. Other columns are ignored, and empty input produces an
empty result.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.page_outline import PageOutline
from countwise.llm.support.documents import valid_text
from countwise.operators.lookup import LookupTable
from countwise.sources.scratch import ScratchTables
from countwise.sources.tables import repartition_small_input

URL_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


def select_content_paths(pages: DataFrame) -> DataFrame:
    """Return each host's content paths as ``host``, ``path``, ``votes`` and ``n_pages``.

    A path is selected if it ranks first on a majority of the ``n_pages`` pages that contain it, so
    a host may have one content path per template, with no limit on the number of templates.
    """
    return _select_majority_paths(_rank_candidate_paths(pages))


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its source ``path`` for each page.

    ``content_paths`` is the output of :func:`select_content_paths`, computed from ``pages`` by
    default. Each page uses the content path it contains with the strongest consensus, falling back
    to its own highest-scoring path. Blocks are joined by blank lines, with character references
    decoded and whitespace collapsed. The text is empty if no article is found.
    """
    result_type = pa.struct([("text", pa.string()), ("path", pa.string())])

    @F.arrow_udf("text string, path string")
    def extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(htmls, paths.to_pylist(), strict=True)
        return pa.array(
            [_extract_page_text(html.as_py(), path) for html, path in pairs],
            result_type,
        )

    with ScratchTables() as scratch:
        candidates_df = scratch.write(_rank_candidate_paths(pages))
        overrides = _build_path_overrides(
            candidates_df,
            (
                _select_majority_paths(candidates_df)
                if content_paths is None
                else content_paths
            ),
        )
    keyed_df = repartition_small_input(pages.select("page_id", "url", "html")).select(
        "*", _url_host(), _page_digest()
    )
    extracted_df = overrides.attach(keyed_df, "path").withColumn(
        "found", extract(valid_text("html"), "path")
    )
    return extracted_df.select("page_id", "url", "found.*")


def _rank_candidate_paths(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``digest``, ``path`` and rank (``place``, 0 is best) per page and path."""

    @F.arrow_udf("array<string>")
    def rank_paths(htmls: pa.Array) -> pa.Array:
        scores = (PageOutline(html.as_py()).scores for html in htmls)
        ranked = [
            sorted(page_scores, key=page_scores.get, reverse=True)
            for page_scores in scores
        ]
        return pa.array(ranked, pa.list_(pa.string()))

    ranked_df = repartition_small_input(pages.select("url", "html")).select(
        _url_host(), _page_digest(), rank_paths(valid_text("html")).alias("paths")
    )
    return ranked_df.select(
        "host", "digest", F.posexplode_outer("paths").alias("place", "path")
    )


def _select_majority_paths(candidates_df: DataFrame) -> DataFrame:
    vote_counts_df = candidates_df.groupBy("host", "path").agg(
        F.count_if(F.col("place") == 0).alias("votes"), F.count("*").alias("n_pages")
    )
    return vote_counts_df.filter(2 * F.col("votes") > F.col("n_pages"))


def _build_path_overrides(
    candidates_df: DataFrame, content_paths: DataFrame
) -> LookupTable:
    """Map ``(host, digest)`` to the best consensus path where it is not the page's top path."""
    disagreement = 1 - F.col("votes") / (F.col("n_pages") + 1)
    disagreement_lookup = LookupTable.measure(
        content_paths, ["host", "path"], disagreement, F.col("n_pages")
    )
    matched_df = disagreement_lookup.attach(candidates_df, "doubt").filter(
        F.isnotnull("doubt")
    )
    selected_df = matched_df.groupBy("host", "digest").agg(
        F.min(F.struct("doubt", "path", "place")).alias("choice"),
        F.count("*").alias("uses"),
    )
    overrides_df = selected_df.filter(F.col("choice.place") > 0)
    return LookupTable.measure(
        overrides_df, ["host", "digest"], F.col("choice.path"), F.col("uses")
    )


def _extract_page_text(html: str, override_path: str | None) -> tuple[str, str | None]:
    outline = PageOutline(html)
    path = override_path or outline.best_path()
    return outline.text(path), path


def _page_digest() -> Column:
    """Hash the HTML to get a join key that works even when page IDs are null or duplicated."""
    return F.unhex(F.sha2(valid_text("html"), 256)).alias("digest")


def _url_host() -> Column:
    return F.regexp_extract(F.lower(valid_text("url")), URL_HOST_PATTERN, 1).alias(
        "host"
    )
