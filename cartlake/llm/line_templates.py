"""Line deduplication using a fixed-depth log-template tree (Drain; He et al., ICWS 2017).

Tokens containing a digit, an ``@`` or a URL scheme are masked. Each line is then routed to a leaf by
its token count and leading tokens. Within the leaf it is clustered with an earlier similar line,
and the positions where a cluster's lines differ become variable fields of their template.

Drain processes lines sequentially. Here a leaf's lines are ordered by hash, and each is assigned to
its earliest match. A line is compared with the first line containing each of its tokens, which
resolves large clusters cheaply, and then with any earlier lines that pass an exact prefix filter.
No leaf is collected into a single task, and only built-in functions, aggregations and joins are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.columns import text_or_empty, words
from cartlake.operators.joins import skew_join
from cartlake.operators.keys import KeySet
from cartlake.sources.scratch import materialize

WILDCARD = "<*>"
# Lines with at least this many tokens are unlikely to appear in two documents by chance.
PASSAGE_TOKENS = 13

_VARIABLE_MARK = "[0-9@]|://"
_VARIABLE_TOKEN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARK})\S*+"
_DOCUMENT_KEYS = ("doc_key", "text_key")
_VARIANT_KEYS = ("leaf", "variant")
_GROUP_KEYS = ("leaf", "founder")
_SKETCH_COLUMNS = tuple(f"sketch_{bit}" for bit in range(8))
_VARIANTS_PER_SLICE = 1024


@dataclass(frozen=True)
class TemplateTree:
    """Tree settings: the number of ``leading_tokens`` to branch on and the minimum positional ``similarity`` to merge."""

    leading_tokens: int = 3
    similarity: float = 0.6


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    min_documents: int = 3,
    passage_tokens: int = PASSAGE_TOKENS,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines whose template appears in at least ``min_documents`` documents.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_lines`` and ``n_dropped``. A line of at
    least ``passage_tokens`` tokens shared by fewer documents is a copied passage, and is kept only in the
    document with the minimum id. With ``keep_first``, each template's first document also keeps its lines.

    Text is split on line feeds. Blank lines are always kept, and a line with only variable tokens, such
    as a row of numbers, is matched without masking. Null text is treated as empty, and texts and lines
    are never truncated. Rows with the same id (including null) and text count as one document and are
    all returned. Empty input yields empty output, and other columns are ignored.
    """
    keyed_docs = _with_document_keys(docs)
    lines, _ = _cluster_lines(keyed_docs, tree, min_documents, passage_tokens)
    is_later_doc = struct(*_DOCUMENT_KEYS) != col("first_document")
    should_drop = (
        is_later_doc
        if keep_first
        else is_later_doc | (col("n_documents") >= min_documents)
    )
    lines_to_drop = skew_join(lines, _filter_recurring(lines), _GROUP_KEYS).filter(
        should_drop
    )
    dropped_by_doc = lines_to_drop.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("line_no").alias("dropped")
    )
    # Use a shuffle hash join built on the smaller side to avoid sorting the texts.
    annotated = keyed_docs.join(
        dropped_by_doc.hint("shuffle_hash"), list(_DOCUMENT_KEYS), "left"
    ).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return annotated.select(
        "doc_id",
        concat_ws(
            "\n", transform(retained_line_nos, lambda line_no: get("lines", line_no))
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    min_documents: int = 3,
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` removes, with its ``n_documents``, for review."""
    keyed_docs = _with_document_keys(docs)
    lines, merges = _cluster_lines(keyed_docs, tree, min_documents, passage_tokens)
    clusters = _filter_recurring(lines)
    representatives = skew_join(
        lines,
        clusters.select("leaf", col("founder").alias("variant")),
        _VARIANT_KEYS,
        "left_semi",
    )
    representative_tokens = (
        _variant_tokens(keyed_docs, representatives, tree)
        .withColumnRenamed("variant", "founder")
        .distinct()
    )
    mismatches = merges.select(*_GROUP_KEYS, explode("differing").alias("position"))
    wildcard_positions = mismatches.groupBy(*_GROUP_KEYS).agg(
        collect_set("position").alias("fields")
    )
    template = transform(
        "tokens",
        lambda token, position: when(
            array_contains("fields", position), WILDCARD
        ).otherwise(token),
    )
    cluster_details = clusters.join(representative_tokens, list(_GROUP_KEYS)).join(
        wildcard_positions, list(_GROUP_KEYS), "left"
    )
    return cluster_details.select(
        concat_ws(" ", template).alias("template"), "n_documents"
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    keys = {
        "doc_key": coalesce("doc_id", lit(0)),
        "text_key": xxhash64("doc_id", "text"),
    }
    return docs.select("doc_id", text_or_empty()).withColumns(keys)


def _split_lines(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _assign_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Drop blank lines and add each line's masked ``tokens``, their hash (``variant``) and its ``leaf``."""
    line = col("line")
    masked = regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    normalized = when(
        line.rlike(_VARIABLE_MARK) & masked.rlike(r"\p{L}"), masked
    ).otherwise(line)
    # The explode blocks predicate pushdown, which would tokenize every line twice.
    tokenized = lines.withColumn("tokens", explode(array(words(normalized)))).filter(
        size("tokens") > 0
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    return tokenized.withColumns({"leaf": leaf, "variant": xxhash64("tokens")})


def _cluster_lines(
    keyed_docs: DataFrame, tree: TemplateTree, min_documents: int, passage_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster leaves with at least ``quorum`` lines. Return the lines with their representative (``founder``), and the merges."""
    min_support = when(
        size("tokens") >= passage_tokens, min(2, min_documents)
    ).otherwise(min_documents)
    with_leaves = _assign_leaves(_split_lines(keyed_docs), tree)
    line_index = materialize(
        with_leaves.select(
            *_DOCUMENT_KEYS, "line_no", *_VARIANT_KEYS, min_support.alias("quorum")
        )
    )
    leaf_stats = line_index.groupBy("leaf", "quorum").agg(
        count("*").alias("n_lines"),
        (F.min("variant") != F.max("variant")).alias("mixed"),
    )
    frequent_leaves = leaf_stats.filter("n_lines >= quorum").select("leaf", "mixed")
    lines = materialize(skew_join(line_index, frequent_leaves, "leaf"))
    merges = materialize(
        _merge_variants(
            materialize(_variant_tokens(keyed_docs, lines.filter("mixed"), tree)), tree
        )
    )
    clustered = skew_join(lines, merges.drop("differing"), _VARIANT_KEYS, "left")
    return clustered.withColumn("founder", coalesce("founder", "variant")), merges


def _variant_tokens(
    keyed_docs: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the tokens of each variant in ``lines`` by re-tokenizing one example line."""
    line_keys = (*_DOCUMENT_KEYS, "line_no")
    examples = (
        lines.groupBy(*_VARIANT_KEYS)
        .agg(F.min(struct(*line_keys)).alias("example"))
        .select("example.*")
    )
    return _assign_leaves(
        KeySet.stored(examples, *line_keys).keep(_split_lines(keyed_docs)), tree
    ).select(*_VARIANT_KEYS, "tokens")


def _merge_variants(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the variants that have an earlier match, with the earliest as ``founder`` and the ``differing`` positions."""
    profiles = materialize(_build_profiles(variants, tree))
    initial_matches = materialize(
        _select_earliest_match(
            _filter_similar_pairs(_initial_candidates(profiles, tree), variants, tree)
        )
    )
    remaining_pairs = materialize(
        _remaining_candidates(profiles, initial_matches, tree)
    )
    return _select_earliest_match(
        initial_matches.unionByName(
            _filter_similar_pairs(remaining_pairs, variants, tree)
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, variants: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Keep the candidate ``pairs`` that meet the similarity threshold and add their ``differing`` positions."""
    mismatches = transform(
        "tokens",
        lambda token, position: when(token != get("founding", position), position),
    )
    with_tokens = skew_join(
        skew_join(pairs, variants, _VARIANT_KEYS),
        variants.toDF(*_GROUP_KEYS, "founding"),
        _GROUP_KEYS,
    )
    matches = with_tokens.withColumn("differing", array_compact(mismatches)).filter(
        (size("tokens") - size("differing")) / size("tokens") >= tree.similarity
    )
    return matches.select(*_VARIANT_KEYS, "founder", "differing")


def _select_earliest_match(matches: DataFrame) -> DataFrame:
    earliest = matches.groupBy(*_VARIANT_KEYS).agg(
        F.min(struct("founder", "differing")).alias("choice")
    )
    return earliest.select(*_VARIANT_KEYS, "choice.*")


def _implied_token_count(tree: TemplateTree) -> int:
    """Return the number of leading tokens implied by the last one, since all lines in a leaf share them."""
    return max(tree.leading_tokens - 1, 0)


def _meets_similarity(n_matching: Column, tree: TemplateTree) -> Column:
    return (_implied_token_count(tree) + n_matching) / col(
        "n_tokens"
    ) >= tree.similarity


def _build_profiles(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build profiles for the variants that share enough fields, i.e. (position, token) pairs, to match another.

    ``firsts`` lists the first variant containing each field, if it is earlier. With fields ordered by rarity,
    the first field two similar lines share must be followed by enough others, so it is in the ``prefix`` of
    both. Fields found in only two variants are left out of the prefix, since ``firsts`` covers that pair.
    """
    hashes = transform(
        "tokens", lambda token, position: xxhash64("leaf", position, token)
    )
    exploded_fields = posexplode(
        F.slice(hashes, _implied_token_count(tree) + 1, size("tokens"))
    ).alias("position", "field")
    fields = variants.select(
        *_VARIANT_KEYS, size("tokens").alias("n_tokens"), exploded_fields
    )
    field_stats = fields.groupBy("field").agg(
        F.min("variant").alias("first"), count("*").alias("holders")
    )
    shared_fields = skew_join(fields, field_stats.filter("holders > 1"), "field")
    # Each sketch column XORs in one bit of every field's hash, at the field's position modulo 64.
    sketch = [
        expr(f"bit_xor(((field >> {bit}) & 1) << position) AS {name}")
        for bit, name in enumerate(_SKETCH_COLUMNS)
    ]
    by_variant = shared_fields.repartition(*_VARIANT_KEYS).groupBy(
        *_VARIANT_KEYS, "n_tokens"
    )
    profiles = by_variant.agg(
        count("*").alias("n_shared"),
        collect_list(when(col("first") < col("variant"), col("first"))).alias("firsts"),
        sort_array(collect_list(struct("holders", "field", "first"))).alias("prefix"),
        *sketch,
    )
    prefix = F.filter(
        "prefix",
        lambda field, rank: (field["holders"] > 2)
        & _meets_similarity(col("n_shared") - rank, tree),
    )
    return (
        profiles.filter(_meets_similarity(col("n_shared"), tree))
        .withColumn("prefix", prefix)
        .drop("n_shared")
    )


def _initial_candidates(profiles: DataFrame, tree: TemplateTree) -> DataFrame:
    """Pair each variant with ``founder`` candidates: earlier variants that were first to contain one of its fields.

    A candidate shares at least the fields it was first to contain, and at most also those of earlier candidates.
    These bounds prune candidates that cannot reach the threshold and those that follow a guaranteed match.
    """
    candidates = profiles.select(
        *_VARIANT_KEYS, "n_tokens", explode("firsts").alias("founder")
    )
    candidate_window = Window.partitionBy(*_VARIANT_KEYS).orderBy("founder")
    bounds = {
        "at_most": F.sum("count").over(candidate_window),
        "best_earlier": F.max("count").over(
            candidate_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    overlaps = (
        candidates.groupBy(*_VARIANT_KEYS, "n_tokens", "founder")
        .count()
        .withColumns(bounds)
    )
    is_unresolved = isnull("best_earlier") | ~_meets_similarity(
        col("best_earlier"), tree
    )
    return overlaps.filter(
        _meets_similarity(col("at_most"), tree) & is_unresolved
    ).select(*_VARIANT_KEYS, "founder")


def _remaining_candidates(
    profiles: DataFrame, initial_matches: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Pair each variant with the other ``founder`` candidates before its initial match, or before itself if unmatched.

    The distance between sketches is a lower bound on the lines' Hamming distance, which prunes most pairs
    without reading tokens. The variants containing a field are range-partitioned into slices. This spreads
    frequent fields across tasks and lets a variant skip the slices beyond its upper bound.
    """

    def get_slice_id(variant_column: str) -> Column:
        return floor(
            (col(variant_column) / 2.0**64 + 0.5) * col("holders") / _VARIANTS_PER_SLICE
        )

    with_prefix = profiles.filter(size("prefix") > 0)
    with_matches = skew_join(
        with_prefix, initial_matches.drop("differing"), _VARIANT_KEYS, "left"
    )
    upper_bound = coalesce("founder", "variant").alias("limit")
    probe_fields = with_matches.select(
        *_VARIANT_KEYS, "n_tokens", *_SKETCH_COLUMNS, upper_bound, inline("prefix")
    )
    slices = explode(sequence(get_slice_id("first"), get_slice_id("limit")))
    probes = probe_fields.filter(col("first") < col("limit")).withColumn(
        "slice", slices
    )
    candidate_fields = with_prefix.select(
        "leaf", col("variant").alias("founder"), *_SKETCH_COLUMNS, inline("prefix")
    )
    postings = candidate_fields.filter(col("first") < col("founder")).select(
        *_GROUP_KEYS,
        "field",
        get_slice_id("founder").alias("slice"),
        *[col(name).alias(f"other_{name}") for name in _SKETCH_COLUMNS],
    )
    # Force a sort-merge join: Spark's estimate ignores the exploded arrays, so it would broadcast based on stored size.
    pairs = skew_join(probes, postings.hint("merge"), ["leaf", "field", "slice"])
    sketch_distance = expr(
        f"bit_count({' | '.join(f'({name} ^ other_{name})' for name in _SKETCH_COLUMNS)})"
    )
    can_match = (col("n_tokens") - sketch_distance) / col("n_tokens") >= tree.similarity
    return (
        pairs.filter((col("founder") < col("limit")) & can_match)
        .select(*_VARIANT_KEYS, "founder")
        .distinct()
    )


def _filter_recurring(lines: DataFrame) -> DataFrame:
    docs_by_cluster = (
        lines.select(*_GROUP_KEYS, "quorum", *_DOCUMENT_KEYS)
        .distinct()
        .groupBy(*_GROUP_KEYS, "quorum")
    )
    cluster_stats = docs_by_cluster.agg(
        count("*").alias("n_documents"),
        F.min(struct(*_DOCUMENT_KEYS)).alias("first_document"),
    )
    return cluster_stats.filter("n_documents >= quorum").drop("quorum")
