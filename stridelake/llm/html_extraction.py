"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, ExAlg, 2003).

A token is an element or a text block, identified by its DOM path. Tokens that a template generates together
occur equally often on every page of the host, so those with the same occurrence vector form an equivalence
class. A class is valid if it contains markup, is consistently ordered and nests within the larger classes. The
valid classes make up the template. The gaps between their tokens are slots, and the article is the slot that
contains most of the text that varies between pages.

Occurrence vectors are compared by a sum of hashes, so a host's pages are never collected in a single task.

A layout is a set of containers. A layout too rare to affect its host's template gets a separate template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.frames import materialise
from stridelake.llm.html_pages import LAYOUT_TAGS, ROOT_TOKEN, Page
from stridelake.llm.html_slots import Slots, Template
from stridelake.llm.tasks import (
    make_arrow_udf,
    rechunk_batches,
    decode_texts,
    apply_text_udf,
    map_batches,
)
from stridelake.operators.joins import semi_join, lookup_join

_HOST = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_OCCURRENCE_COLUMNS = (
    "page",
    "token",
    "position",
    "n",
    "n_chars",
    "is_container",
    "layout",
)


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit("")).alias("host")


def _get_container_tokens(page: Page) -> set[int]:
    return {element.token for element in page.elements if element.tag in LAYOUT_TAGS}


def _hash_layout(containers: set[int]) -> int:
    return sum(containers) % 2**63


def _hash_page_layouts(html: list[str]) -> pa.Array:
    return pa.array(
        [_hash_layout(_get_container_tokens(Page(page))) for page in html], pa.int64()
    )


def _count_token_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first position, occurrence count and non-link text length for each page and token."""
    for chunk in rechunk_batches(batches):
        rows = []
        for i, page in enumerate(map(Page, decode_texts(chunk["text"]))):
            n_chars = page.plain_chars(page.blocks)
            rows_by_token = {}
            layout = _hash_layout(containers := _get_container_tokens(page))
            for node in (*page.elements, *page.blocks):
                is_container = int(node.token in containers)
                row = rows_by_token.setdefault(
                    node.token,
                    [i, node.token, node.position, 0, 0, is_container, layout],
                )
                row[3] += 1
                row[4] += n_chars.get(node, 0)
            rows += rows_by_token.values()
        indices, *columns = (pa.array(column, pa.int64()) for column in zip(*rows))
        yield pa.record_batch(
            [chunk["host"].take(indices), chunk["page"].take(indices), *columns],
            ["host", *_OCCURRENCE_COLUMNS],
        )


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer a `template` per `host`: its frequent tokens by equivalence class, outer classes first, in page order.

    A token is frequent if it occurs on at least `min_pages` pages and `min_share` of the host's pages. A template
    therefore has no more tokens than `1 / min_share` average pages. The host-level row has a null `layout`. A layout
    on at least `min_pages` pages, regardless of share, gets an extra row inferred from those pages alone if the host
    template is missing one of its slots (a container whose text length varies). Fixed-length containers do not
    count, since they may just be part of a heavily duplicated article.
    """
    texts = pages.select(
        _extract_host(),
        F.xxhash64("html").alias("page"),
        F.col("html").cast("string").alias("text"),
    )
    schema = ", ".join(
        ["host string", *(f"{name} bigint" for name in _OCCURRENCE_COLUMNS)]
    )
    occurrences = map_batches(
        texts.filter("host IS NOT NULL"), _count_token_occurrences, schema
    )
    layout_keys = F.explode(F.array(F.lit(None), F.xxhash64("host", "layout")))
    by_token = occurrences.withColumn("layout", layout_keys).groupBy(
        "host", "layout", "token"
    )
    token_stats = by_token.agg(
        F.count("*").alias("n_pages"),
        F.sum("n").alias("n"),
        F.sum(F.hash("page", "n")).alias("vector"),
        F.avg("position").alias("position"),
        F.avg("n_chars").alias("n_chars"),
        ((F.max("is_container") == 1) & (F.min("n_chars") < F.max("n_chars"))).alias(
            "is_slot"
        ),
    )
    repeated = materialise(token_stats.filter(F.col("n_pages") >= min_pages), "tokens")
    repeated = repeated.withColumns(
        {
            "scope": F.xxhash64("host", "layout"),
            "host_token": F.xxhash64("host", "token"),
        }
    )
    page_counts = repeated.filter(F.col("token") == ROOT_TOKEN).select(
        "scope", F.col("n_pages").alias("all_pages")
    )
    frequent = lookup_join(repeated, page_counts, "scope").filter(
        F.col("n_pages") >= min_share * F.col("all_pages")
    )
    host_tokens = frequent.filter("layout IS NULL")
    missing_slots = lookup_join(
        repeated.filter("layout IS NOT NULL AND is_slot"),
        host_tokens,
        "host_token",
        "left_anti",
    )
    frequent = host_tokens.unionByName(semi_join(frequent, missing_slots, "layout"))
    equivalence_class = F.xxhash64("n_pages", "n", "vector").alias("equivalence_class")
    entries = F.collect_list(
        F.struct(
            -F.col("n_pages"), "n", equivalence_class, "position", "token", "n_chars"
        )
    )
    template_fields = (
        F.col("entries")[name].alias(name)
        for name in ("equivalence_class", "token", "n_chars")
    )
    by_layout = frequent.groupBy("host", "layout").agg(
        F.sort_array(entries).alias("entries")
    )
    return by_layout.select(
        "host", "layout", F.struct(*template_fields).alias("template")
    )


def _with_template(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page's `template` by `layout`, falling back to host. Only multi-template hosts need the layout."""
    if "layout" not in templates.columns:
        templates = templates.withColumn("layout", F.lit(None).cast("bigint"))
    host_templates = templates.filter("layout IS NULL")
    layout_templates = templates.filter("layout IS NOT NULL")
    if layout_templates.isEmpty():
        return lookup_join(df, host_templates, "host", "left")
    multi_template_hosts = layout_templates.select(
        "host", F.lit(True).alias("is_varied")
    ).distinct()
    df = lookup_join(
        df, host_templates.join(multi_template_hosts, "host", "left"), "host", "left"
    )
    df = df.withColumn("text", F.when(F.col("is_varied"), F.col("row.html")))
    df = df.withColumn(
        "layout", F.xxhash64("host", apply_text_udf(df, _hash_page_layouts, "bigint"))
    ).drop("text")
    joined = lookup_join(
        df,
        layout_templates.select("layout", F.col("template").alias("own")),
        "layout",
        "left",
    )
    return joined.withColumn("template", F.coalesce("own", "template"))


def _extract_articles(
    scopes: pa.Array, templates: pa.Array, html: pa.Array
) -> pa.Array:
    template_cache, articles = {}, []
    for chunk in rechunk_batches(
        [pa.record_batch({"scope": scopes, "template": templates, "text": html})]
    ):
        texts = []
        for i, (scope, page) in enumerate(
            zip(chunk["scope"].to_pylist(), decode_texts(chunk["text"]))
        ):
            if scope not in template_cache:
                template_fields = chunk["template"][i].as_py()
                template_cache[scope] = template_fields and Template(**template_fields)
            texts.append(Slots(Page(page), template_cache[scope]).article())
        articles.append(pa.array(texts, pa.string()))
    return pa.concat_arrays(articles)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the extracted article to every row of `pages` (url, html) as `text`, replacing any existing `text` column.

    Blocks are joined in page order by two newlines, with entities decoded and whitespace collapsed to single
    spaces. A null or empty page, or one without an article, yields an empty string. Pages are not truncated. Without
    a template (e.g. a null url, or a host with few or only identical pages), extraction uses only the page's own
    markup and text; ties go to the first slot. Pass `templates` to reuse those inferred from an earlier crawl.
    """
    keyed = pages.select(
        _extract_host(), F.xxhash64("url").alias("address"), F.struct("*").alias("row")
    )
    joined = _with_template(
        keyed,
        (
            materialise(infer_templates(pages), "templates")
            if templates is None
            else templates
        ),
    )
    scope = F.xxhash64("host", "layout")
    text = make_arrow_udf(pages.sparkSession, _extract_articles, "string")(
        scope, "template", F.col("row.html").cast("string")
    )
    extracted = joined.select("row", text.alias("text"))
    return extracted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
