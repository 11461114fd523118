"""Secret scanning: a high-recall regex finds candidates, and a random forest filters out false positives.

The forest is trained with Spark ML on labeled candidates and compiled into a single SQL expression, so
the scan uses only built-in functions. Only the candidates are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    transform,
    xxhash64,
)

from cartlake.llm.columns import text_or_empty
from cartlake.llm.sampling import bounded_sample
from cartlake.sources.scratch import materialize_with_count

# Words that are common in identifiers, placeholders and prose, but unlikely in random keys.
DICTIONARY = tuple("""
    the and for that with this from your our here not are was have ing tion ment able over under
    example sample dummy test demo fake change replace insert placeholder redacted default none null true false
    access secret password token key user name admin account client server service private public value string
    get set add new create update delete read write load open close start stop run build check handle process
    data file path list item index type class object config setting manager factory builder request response
    application context exception error message event model view controller connection version number count size
    """.split())
# Key prefixes of well-known providers, and keywords and paths that indicate a secret or a false positive.
_KEY_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|MII|npm_|hf_)"
_SECRET_WORDS = r"(?i)secret|passw|pwd|token|key|credential|auth|bearer|private"
_HARMLESS_WORDS = r"(?i)sha\d*\b|md5|commit|checksum|digest|hash|uuid|version|(?<![a-z])id\b|example|sample|order"
_SAMPLE_PATH = r"(?i)test|spec|example|sample|fixture|mock|docs?/|readme|\.md$|lock"
_CONFIG_PATH = r"(?i)\.env|config|setting|secret|credential|deploy|\.(?:ya?ml|ini|pem|properties|tf)$"

# Matches an assigned value, or a run of key characters: at least 12 including a digit, or at least 20.
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"""(?<=[=:]\x20{0,2}["']?)(?!//)[^\s"'=:,;][^\s"',;]{5,}+"""
    r"|(?=[\w+/-]{12})(?=[A-Za-z_+/-]*+[0-9]|[\w+/-]{20})[\w+/-]++(?:==?(?![\w\"'=]))?)"
)
_CONTEXT_CHARS = 48
_NEAR_CHARS = 16


@dataclass(frozen=True)
class SecretFilter:
    """A random forest compiled to the SQL expression ``score`` over :func:`candidate_features` for ``dictionary``."""

    score: str
    dictionary: Collection[str] = DICTIONARY

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        dictionary: Collection[str] = DICTIONARY,
        *,
        max_samples: int = 100_000,
        n_trees: int = 24,
        max_depth: int = 8,
        seed: int = 0,
    ) -> SecretFilter:
        """Train on a deterministic sample of up to ``max_samples`` labeled :func:`find_secret_candidates` rows.

        Requires ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``. Unlabeled rows are
        ignored, and other nulls are treated as empty. With no training rows, every candidate scores 1.
        """
        features = candidate_features(dictionary)
        labeled = candidates.filter(col("is_secret").isNotNull())
        sample = bounded_sample(
            labeled, max_samples, "value", "before", "after", "path", "is_secret"
        )
        label = col("is_secret").cast("double").alias("label")
        train_df, count = materialize_with_count(
            sample.select(
                label, *[feature.alias(name) for name, feature in features.items()]
            )
        )
        if not count:
            return cls("1D", dictionary)
        # With 0/1 labels, variance gives the same splits as Gini impurity, and each leaf predicts its positive rate.
        forest = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                train_df
            )
        )
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))
            for tree in forest.trees
        ]
        return cls(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}", dictionary)

    def apply(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that each candidate is a secret."""
        features_df = candidates.withColumns(candidate_features(self.dictionary))
        return features_df.select(
            *candidates.drop("score").columns, expr(self.score).alias("score")
        )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    *,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score`` and the prediction ``is_secret`` for each candidate.

    The raw value is omitted: ``hint`` holds a prefix of up to four characters, and ``sha256`` identifies
    equal values. See :func:`find_secret_candidates` for ``path`` and edge case handling.
    """
    return secret_filter.apply(find_secret_candidates(docs, path)).select(
        "doc_id",
        "start",
        (col("start") + F.length("value")).alias("end"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
        expr("left(value, least(4, length(value) div 5))").alias("hint"),
        sha2("value", 256).alias("sha256"),
    )


def find_secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, ``start``, ``value``, and ``before`` and ``after`` context.

    ``start`` is a code point offset, and the ``path`` argument names the column with the document's source.
    A null text or path is treated as empty, and long texts are scanned in full. Candidates from duplicate
    rows are deduplicated, null ids are kept, empty input gives empty output, and other columns are ignored.
    """
    path_col = lit("") if path is None else text_or_empty(path)
    texts = docs.select("doc_id", path_col.alias("path"), text_or_empty()).filter(
        col("text").rlike(_CANDIDATE_PATTERN)
    )
    split_texts = texts.select(
        "doc_id",
        "path",
        xxhash64("text").alias("text_key"),
        split("text", _CANDIDATE_PATTERN).alias("gaps"),
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("values"),
    )

    def build_candidate(value: Column, index: Column) -> Column:
        leading = get("gaps", index)
        trailing = get("gaps", index + 1)
        width = lit(_CONTEXT_CHARS)
        left_context = concat_ws(
            "", right(get("values", index - 1), width), right(leading, width)
        )
        return struct(
            index.alias("number"),
            (F.length(leading) + F.length(value)).alias("advance"),
            value.alias("value"),
            right(left_context, width).alias("before"),
            left(trailing, width).alias("after"),
        )

    doc_keys = ("doc_id", "path", "text_key")
    candidates = split_texts.select(
        *doc_keys, inline(transform("values", build_candidate))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("number"))
    return candidates.select(
        "doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        "value",
        "before",
        "after",
    )


def candidate_features(dictionary: Collection[str]) -> dict[str, Column]:
    """Build the model's feature expressions from the ``value``, ``before``, ``after`` and ``path`` columns."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    word_regex = "|".join(
        re.escape(word.lower())
        for word in sorted(dictionary, key=lambda word: (-len(word), word))
    )
    features = {
        "length": length,
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "symbol_changes": match_rate(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "syllable_changes": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "unchanged": match_rate(r"(.)(?=\1)"),
        "digit_share": match_rate("[0-9]"),
        "capital_share": match_rate("[A-Z]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), word_regex, "")) / length,
        "key_prefix": value.rlike(_KEY_PREFIX),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "config_path": path.rlike(_CONFIG_PATH),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_word_next": right(before, lit(_NEAR_CHARS)).rlike(_SECRET_WORDS),
        "harmless_word_next": right(before, lit(_NEAR_CHARS)).rlike(_HARMLESS_WORDS),
        "secret_word_around": concat_ws(" ", before, after).rlike(_SECRET_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of a Spark ML debug string to SQL. An ``Else`` line separates a split's branches."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(feature_idx)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
