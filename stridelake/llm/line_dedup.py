"""Remove lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed like log messages with a fixed-depth tree (He et al., Drain, 2017): tokens containing digits become
wildcards, then the token count and leading tokens select a leaf. Drain next compares each line with the leaf's
templates sequentially. To be independent of order and leaf size, this module instead computes each field value's
support: the number of distinct lines in the leaf that have it. A line's highest-support fields are constant and
the rest are variable: "Posted by ann in the forum" has the template "Posted by <*> in the forum".

In a long line each field spans several tokens, so one variable token makes the whole field variable. Long lines are
therefore also compared token by token, as in Drain, with the leaf's representative line for each of their tokens.
Small leaves are matched within one row. Only large leaves are exploded by token, after pruning unrelated lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.frames import keeps_only_its_result, key_by_document, materialise
from stridelake.operators.columns import with_pushdown_barrier
from stridelake.operators.joins import semi_join, lookup_join, sample_for_skew
from stridelake.operators.screening import prefilter_by_keys, prefiltered_join

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_SKETCH_WORDS = 128
# A leaf is large (`crowded`) if its distinct long lines exceed either limit: line count or total tokens.
VARIANTS_PER_ROW, TOKENS_PER_ROW = 16, 100_000


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template inference and recurring line removal.

    A template recurs if it appears in at least `min_docs` distinct documents. `keep_first` retains it in the first.

    A template longer than `passage_words` tokens is a passage. Passages are not shared by chance, so two distinct
    texts are enough for one to recur. With `spare_near_copies`, a passage in fewer than `min_docs` documents is also
    retained in those similar to the first, so that near-duplicate detection can still match them. Documents that
    remain after that step need another pass with this setting disabled.

    The first `depth` tokens select the leaf. The rest form at most `max_fields` fields: one token each, or
    equal-width spans in longer lines. Fields can be variable only if at least a `similarity` fraction of them, and
    at least `min_constants`, stay constant, including the leading tokens. Longer lines also match if the same
    fraction of individual tokens is constant.
    """

    min_docs: int = 10
    keep_first: bool = True
    depth: int = 2
    max_fields: int = 14
    similarity: float = 0.65
    min_constants: int = 4
    passage_words: int = 50
    spare_near_copies: bool = False


def _tokens(line: Column) -> Column:
    normalised = F.regexp_replace(line, r"\s", " ")
    # Don't mask mostly numeric lines, such as table rows: they are not instances of a template.
    mostly_words = 2 * F.regexp_count(line, F.lit(_TOKEN_WITH_DIGIT)) <= F.regexp_count(
        line, F.lit(r"\S+")
    )
    masked = F.when(
        mostly_words, F.regexp_replace(normalised, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(normalised)
    # Fast path: most lines need no replacement, and checking is much cheaper than replacing.
    is_plain = line.rlike(r"\A[^0-9\x09-\x0D]*+\z")
    return F.array_remove(F.split(F.when(is_plain, line).otherwise(masked), " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    return key_by_document(docs).select(
        "document", F.posexplode(F.split("row.text", "\n")).alias("line_no", "line")
    )


def _parse_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Parse each non-blank line into `n_tokens` and hashes of its `leaf`, tokens (`variant`) and `fields`."""

    def hash_field(width: Column, index: Column) -> Column:
        return F.hash(F.slice("tokens", settings.depth + 1 + index * width, width))

    tokenized = (
        _lines(docs)
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("tokens", _tokens(F.col("line")))
    )
    n_trailing = F.greatest(F.size("tokens") - settings.depth, F.lit(0))
    width = F.greatest(F.ceil(n_trailing / settings.max_fields), F.lit(1)).cast("int")
    return tokenized.select(
        "document",
        "line_no",
        F.size("tokens").alias("n_tokens"),
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, settings.depth)).alias(
            "leaf"
        ),
        F.xxhash64("tokens").alias("variant"),
        F.transform(
            F.array_repeat(width, F.ceil(n_trailing / width).cast("int")), hash_field
        ).alias("fields"),
    )


def _min_constant_fields(settings: TemplateSettings) -> Column:
    """Return the minimum number of a line's `fields` that must be constant."""
    min_by_similarity = F.ceil(
        (F.size("fields") + settings.depth) * settings.similarity
    )
    n_constants = F.greatest(min_by_similarity, F.lit(settings.min_constants))
    return F.greatest(n_constants - settings.depth, F.lit(1)).cast("int")


def _infer_line_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer a `template` for each `variant` that shares enough fields with other variants in its leaf."""
    min_fields = _min_constant_fields(settings)
    variants = (
        lines.filter(F.size("fields") > min_fields)
        .select("leaf", "variant", "fields")
        .distinct()
    )
    fields = variants.select(
        "leaf",
        "variant",
        min_fields.alias("needed"),
        F.posexplode("fields").alias("place", "value"),
    )
    values = materialise(
        fields.select(
            "variant", "needed", F.xxhash64("leaf", "place", "value").alias("value")
        ),
        "fields",
    )
    support = (
        values.groupBy("value").agg(F.count("*").alias("support")).filter("support > 1")
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("support", "value")), asc=False
    ).alias("ranked")
    supported = (
        prefiltered_join(values, materialise(support, "support"), "value")
        .groupBy("variant", "needed")
        .agg(ranked)
    )
    # Constants are the top `needed` fields plus any with similar support; frequent variable values have far less.
    support_cutoff = F.try_element_at("ranked", "needed")["support"] / 2
    constants = F.sort_array(
        F.filter("ranked", lambda field: field["support"] > support_cutoff)["value"]
    )
    return supported.filter("size(ranked) >= needed").select(
        "variant", F.xxhash64(constants).alias("template")
    )


def _find_long_variants(
    docs: DataFrame, lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each `variant` that has multi-token fields and shares its `leaf` with another variant.

    Includes `n_lines`, an example `line` and the `crowded` flag. If the example's source row is duplicated, the
    variant appears once per duplicate.
    """
    long_lines = lines.filter(F.col("n_tokens") > settings.depth + settings.max_fields)
    line_key = F.struct("document", "line_no")
    by_variant = long_lines.groupBy("leaf", "variant", "n_tokens")
    variants = by_variant.agg(
        F.count("*").alias("n_lines"), F.min(line_key).alias("example")
    )
    is_large = (F.count("*") > VARIANTS_PER_ROW) | (F.sum("n_tokens") > TOKENS_PER_ROW)
    shared_leaves = (
        variants.groupBy("leaf")
        .agg(F.count("*").alias("n"), is_large.alias("crowded"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = materialise(
        lookup_join(
            variants.drop("n_tokens"),
            shared_leaves,
            "leaf",
            sample=sample_for_skew(long_lines),
        ),
        "wanted",
    )
    # Re-reading these few lines is much cheaper than carrying every line's tokens through the earlier stages.
    examples = prefiltered_join(
        _lines(docs).select(line_key.alias("example"), "line"), candidates, "example"
    )
    return examples.drop("example")


def _token_fields(line: Column, settings: TemplateSettings) -> Column:
    """Return one field per token after the leading ones: a hash of the token, its position and the `leaf`."""
    trailing_tokens = F.slice(_tokens(line), settings.depth + 1, F.length(line))
    return F.transform(
        trailing_tokens, lambda token, position: F.xxhash64("leaf", position, token)
    )


def _match_in_small_leaves(
    variants: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Find matches for `_match_by_token` by aggregating each leaf into a single row."""
    ranked = F.sort_array(
        F.collect_set(F.struct("n_lines", "variant", "line")), asc=False
    ).alias("ranked")
    parsed = F.transform("ranked.line", lambda line: _token_fields(line, settings))
    leaves = with_pushdown_barrier(
        variants.groupBy("leaf").agg(ranked),
        parsed=parsed,
        names=F.col("ranked.variant"),
    )
    lines = leaves.select(
        "parsed", "names", F.posexplode("parsed").alias("own", "fields")
    ).filter("own > 0")
    pairs = lines.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    shared_fields = F.array_intersect("fields", F.get("parsed", "other"))
    is_representative = (
        F.size(F.array_except(shared_fields, F.flatten(F.slice("parsed", 1, "other"))))
        > 0
    )
    matches = pairs.filter(
        (F.size(shared_fields) >= _min_constant_fields(settings)) & is_representative
    )
    return matches.select(
        F.get("names", "own").alias("variant"),
        F.get("names", "other").alias("template"),
    )


@keeps_only_its_result
def _find_match_candidates(
    variants: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return `leaf` and `variant` for all `variants` sharing enough `fields` with another, with few false positives.

    A line allowed k variable fields is split into k + 1 segments, so matching lines share at least one segment.
    """
    n_fields = F.size("fields").cast("bigint")
    with_segment_count = variants.withColumn(
        "n_pieces", F.greatest(n_fields - _min_constant_fields(settings) + 1, F.lit(1))
    )

    def hash_segment(index: Column) -> Column:
        start, end = (
            F.call_function("div", n * n_fields, F.col("n_pieces")).cast("int")
            for n in (index, index + 1)
        )
        return F.xxhash64(F.slice("fields", start + 1, end - start))

    segment_hashes = F.transform(
        F.sequence(F.lit(0), F.col("n_pieces") - 1), hash_segment
    )
    segments = materialise(
        with_segment_count.select(
            "leaf", "variant", F.explode(segment_hashes).alias("piece")
        ),
        "pieces",
    )
    shared_segments = segments.groupBy("piece").count().filter("count > 1")
    return (
        semi_join(segments.select("variant", "leaf", "piece"), shared_segments, "piece")
        .drop("piece")
        .distinct()
    )


def _match_in_large_leaves(
    variants: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Find matches for `_match_by_token` while keeping each leaf distributed across partitions."""
    min_fields = _min_constant_fields(settings)
    fields = _token_fields(F.col("line"), settings)
    candidates = _find_match_candidates(
        with_pushdown_barrier(variants, fields=fields), settings
    )
    values = semi_join(variants, candidates, "leaf").select(
        "variant", "n_lines", F.explode(fields).alias("value")
    )
    most_frequent = F.max_by(
        "variant", F.col("n_lines") + F.col("variant") / 2.0**64
    ).alias("template")
    shared_tokens = (
        values.groupBy("value")
        .agg(most_frequent, F.count("*").alias("support"))
        .filter("support > 1")
    )
    shared_tokens = materialise(shared_tokens.drop("support"), "shared-tokens")
    candidate_fields = materialise(
        semi_join(variants, candidates, "variant").select(
            "variant", fields.alias("fields")
        ),
        "close",
    )
    candidate_tokens = candidate_fields.withColumn("needed", min_fields).select(
        "variant", "needed", F.explode("fields").alias("value")
    )
    token_matches = lookup_join(candidate_tokens, shared_tokens, "value")
    variant_matches = token_matches.groupBy("variant", "needed").agg(
        F.count("*").alias("n"), F.collect_set("template").alias("all")
    )
    pairs = materialise(
        variant_matches.filter("n >= needed").select(
            "variant", F.explode("all").alias("template")
        ),
        "candidates",
    )
    pair_fields = lookup_join(
        pairs.filter("variant != template"), candidate_fields, "variant"
    )
    pair_fields = lookup_join(
        pair_fields,
        candidate_fields.toDF("template", "constants"),
        "template",
        sample=sample_for_skew(pairs),
    )
    return pair_fields.filter(
        F.size(F.array_intersect("fields", "constants")) >= min_fields
    ).select("variant", "template")


@keeps_only_its_result
def _match_by_token(
    docs: DataFrame, lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Pair each long `variant` with every matching `template`: a variant sharing enough tokens by position.

    A token's representative is the most frequent variant containing it. Variants are compared only with the
    representatives of their tokens, which avoids an all-pairs comparison in large leaves.
    """
    variants = materialise(_find_long_variants(docs, lines, settings), "long-variants")
    matches = _match_in_small_leaves(variants.filter("NOT crowded"), settings)
    if not (large_leaf_variants := variants.filter("crowded")).isEmpty():
        matches = matches.union(
            _match_in_large_leaves(
                materialise(large_leaf_variants.distinct(), "crowded"), settings
            )
        )
    return matches.select(
        F.explode(F.array("variant", "template")).alias("variant"), "template"
    ).distinct()


def _assign_templates(
    docs: DataFrame, lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return one row per line and matching `template`."""
    occurrences = lines.drop("leaf", "fields")
    by_token = prefiltered_join(
        occurrences, _match_by_token(docs, lines, settings), "variant"
    )
    by_field = lookup_join(
        occurrences, _infer_line_templates(lines, settings), "variant", "left"
    )
    return (
        by_field.unionByName(by_token)
        .withColumn("template", F.coalesce("template", "variant"))
        .drop("variant")
    )


def _find_recurring_keys(
    occurrences: DataFrame, key: str, settings: TemplateSettings
) -> DataFrame:
    """Return each `key` that `is_common` or is a passage shared by distinct texts, with its `first` document."""
    in_different_texts = F.min("document.text_hash") != F.max("document.text_hash")
    key_stats = occurrences.groupBy(key).agg(
        F.min("document").alias("first"),
        (F.count("*") >= settings.min_docs).alias("is_common"),
        ((F.max("n_tokens") > settings.passage_words) & in_different_texts).alias(
            "is_shared_passage"
        ),
    )
    return key_stats.filter("is_common OR is_shared_passage").drop("is_shared_passage")


def _exclude_near_duplicates(repeats: DataFrame, docs: DataFrame) -> DataFrame:
    """Filter out uncommon `repeats` in near duplicates of the `first` document.

    A near duplicate is another document that shares roughly two thirds or more of its distinct words with the first.
    """
    passages = repeats.filter(~F.col("is_common"))
    doc_keys = passages.select(
        F.explode(F.array("document", "first")).alias("document")
    )
    texts = prefilter_by_keys(
        key_by_document(docs).select("document", "row.text"),
        materialise(doc_keys.distinct(), "wanted"),
        "document",
    )
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    sketch = F.slice(
        F.sort_array(F.transform(words, lambda word: F.hash(word))), 1, _SKETCH_WORDS
    )
    sketches = materialise(
        texts.select("document", sketch.alias("own")), "vocabularies"
    )
    sketch_pairs = lookup_join(
        lookup_join(passages, sketches, "document"),
        sketches.toDF("first", "other"),
        "first",
    )
    is_similar = 3 * F.size(F.array_intersect("own", "other")) >= 2 * F.greatest(
        F.size("own"), F.size("other")
    )
    passages_to_drop = sketch_pairs.filter(
        ~is_similar | (F.col("document") == F.col("first"))
    )
    return repeats.filter("is_common").unionByName(
        passages_to_drop.drop("own", "other")
    )


@keeps_only_its_result
def _find_candidate_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the parsed lines in recurring leaves, since a template cannot occur more often than its leaf."""
    lines = materialise(_parse_lines(docs, settings), "lines")
    recurring_leaves = materialise(
        _find_recurring_keys(lines, "leaf", settings).select("leaf"), "busy-leaves"
    )
    return prefiltered_join(lines, recurring_leaves, "leaf", "left_semi")


@keeps_only_its_result
def _find_lines_to_drop(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each affected `document` with the line numbers to remove in the array `dropped`."""
    occurrences = materialise(
        _assign_templates(docs, _find_candidate_lines(docs, settings), settings), "uses"
    )
    recurring = _find_recurring_keys(
        occurrences.drop("line_no").distinct(), "template", settings
    )
    repeats = lookup_join(occurrences.drop("n_tokens"), recurring, "template")
    if settings.keep_first:
        repeats = repeats.filter(F.col("document") != F.col("first"))
    if settings.spare_near_copies:
        repeats = _exclude_near_duplicates(materialise(repeats, "repeats"), docs)
    return repeats.groupBy("document").agg(F.collect_set("line_no").alias("dropped"))


def _clean_documents(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each `row` with recurring lines removed from its text, along with `n_lines_dropped`."""
    rows = prefiltered_join(
        key_by_document(docs), _find_lines_to_drop(docs, settings), "document", "left"
    )
    is_unchanged = F.col("dropped").isNull()
    rows = with_pushdown_barrier(
        rows, lines=F.when(~is_unchanged, F.split("row.text", "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return rows.select(
        F.col("row")
        .withField("text", F.when(is_unchanged, F.col("row.text")).otherwise(text))
        .alias("row"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_lines_dropped"),
    )


def drop_recurring_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines matching recurring templates from each row's `text` and add `n_lines_dropped`.

    Lines are split on line feeds. All other lines, including blank ones, are preserved, so null or empty text is
    unchanged. The first document is the one with the smallest `doc_id`, with nulls last and ties broken by text hash.
    Duplicate rows count as one document and get the same result. Other columns pass through, except that an
    existing `n_lines_dropped` is overwritten. Empty input returns an empty DataFrame.
    """
    row = F.col("row").withField("n_lines_dropped", F.col("n_lines_dropped"))
    return _clean_documents(docs, settings).select(row.alias("row")).select("row.*")


def drop_boilerplate(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines as `drop_recurring_lines` does, but keep the input columns and drop rows that become blank."""
    has_text_left = (F.col("n_lines_dropped") == 0) | F.col("row.text").rlike(r"\S")
    return _clean_documents(docs, settings).filter(has_text_left).select("row.*")
