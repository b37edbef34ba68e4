"""Line deduplication with a log-template tree: remove lines whose template recurs across documents.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Tokens that
look like variables are masked, then the token count and the leading tokens select a leaf. Within a
leaf, the remaining tokens are split into up to six fields. A template is a line with some fields
replaced by wildcards, such as `Posted by <*> in <*> on <*>`. Longer lines can vary in more positions
than that, so they are also compared token by token with the templates from `majority_templates`.

Each tree node is identified by the hash of its path, and templates are found by aggregation rather
than by inserting lines sequentially. As a result, no leaf is ever collected into a single task, and
the output does not depend on line order.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from marketmart.llm.corpus import WORD, deduplicate_by_id, split_words
from marketmart.llm.majority_templates import find_recurring_variants
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet

WILDCARD = "<*>"

# A token is treated as a variable if it contains a digit or looks like an email address or URL.
_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_TOKEN_PATTERN = rf"(?<!\S)(?=\S*?(?:{_VARIABLE_MARKER_PATTERN}))\S+"

_NUM_FIELDS = 6
_TOKENS_PER_WILDCARD_FIELD = 3
_MIN_SKETCH_BITS = 4


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    Attributes:
        min_documents: Minimum number of distinct documents a template must occur in.
        leading_tokens: Tree depth below the token count level. These tokens may only vary if they
            are masked as variables.
        open_fields: Maximum number of wildcard fields per template. A line is allowed one for
            every three tokens after its first, so short lines must match exactly.
        keep_originals: Keep one instance of heavily duplicated text. A document with more than half
            of its words in recurring lines is treated as a duplicate rather than a page with
            boilerplate. A template that mostly occurs in duplicates is kept in the one with the
            most such words, with ties going to the earliest. Any other template is kept only in
            its first document, and only if that document is a duplicate.
        min_fixed_percent: Minimum percentage of tokens, at any positions, that must match a
            majority template. A line also counts as recurring if it and lines from enough other
            documents match the same one. Only applies when it allows more tokens to vary than the
            line has wildcard fields.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    open_fields: int = 2
    keep_originals: bool = True
    min_fixed_percent: int = 70

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 <= self.open_fields < _NUM_FIELDS
        ):
            raise ValueError(f"invalid settings: {self}")
        if not 0 < self.min_fixed_percent <= 100:
            raise ValueError(f"invalid settings: {self}")


def remove_template_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    *,
    report: str | None = None,
) -> DataFrame:
    """Remove the lines identified by `find_template_lines`, leaving all other lines unchanged.

    Text is split on line feeds. Null texts, empty texts and lines without words are preserved. If
    every line is removed, the text becomes empty. Long texts and lines are not truncated. Rows with
    a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_id`). Empty input
    returns no rows. All other columns are preserved, regardless of their names.

    Args:
        report: Name of a column to add or replace with the removed lines' (line_no, template_id).
    """
    deduplicated = deduplicate_by_id(documents)
    entries = sort_array(collect_list(struct("line_no", "template_id")))
    matches = materialize_as_parquet(
        _match_templates(deduplicated, config)
        .groupBy("doc_id")
        .agg(entries.alias("dropped"))
    )
    # Matches grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    joined = deduplicated.select(struct("*").alias("row")).join(
        matches.hint("shuffle_hash"), col("row.doc_id") == col("doc_id"), "left"
    )
    dropped = col("dropped")
    text = col("row.text")

    def remove_dropped_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped["line_no"]
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # The one-element array binds the split lines to a lambda variable, so the split runs only once.
    cleaned = transform(array(split(text, "\n")), remove_dropped_lines)[0]
    row = col("row").withField("text", when(dropped.isNull(), text).otherwise(cleaned))
    if report:
        row = row.withField(f"`{report}`", coalesce(dropped, array()))
    return joined.select(inline(array(row)))


def find_template_lines(
    documents: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return `doc_id`, `line_no` (0-based) and `template_id` for lines with a recurring template.

    If a line matches several templates, the earliest is chosen, then the one with the most variants.
    Field-level templates take precedence over token-level templates.
    """
    return _match_templates(deduplicate_by_id(documents), config)


def describe_templates(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `template` text and `n_lines` for each `template_id` from `find_template_lines`.

    Each position shows the token if all of the template's lines share it, or a wildcard otherwise.
    """
    tokens = (
        _explode_lines(deduplicate_by_id(documents))
        .join(lines, ["doc_id", "line_no"])
        .select(
            "template_id", posexplode(split_words(col("line"))).alias("place", "token")
        )
    )
    template_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    return (
        tokens.groupBy("template_id", "place")
        .agg(template_token.alias("token"), count("*").alias("n_lines"))
        .groupBy("template_id")
        .agg(
            array_join(ordered_tokens, " ").alias("template"),
            F.max("n_lines").alias("n_lines"),
        )
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return documents.select("doc_id", numbered_lines).filter(col("line").rlike(WORD))


def _match_templates(documents: DataFrame, config: TemplateConfig) -> DataFrame:
    parsed = materialize_as_parquet(_parse_lines(_explode_lines(documents), config))
    with_text = parsed.withColumn("shape", xxhash64("leaf", "fields"))
    parsed = with_text.drop("line")
    candidates = materialize_as_parquet(_prefilter_candidate_lines(parsed, config))
    field_matches = materialize_as_parquet(
        _match_templates_by_field(candidates, config)
    )
    variable_lines = lookup_join(
        with_text,
        materialize_as_parquet(_find_variable_leaves(parsed, config)),
        ["leaf"],
    )
    token_matches = _match_templates_by_token(variable_lines, field_matches, config)
    lines = parsed.select("doc_id", "line_no", "n_tokens", "shape")
    matched = lookup_join(
        lines, field_matches.union(materialize_as_parquet(token_matches)), ["shape"]
    )
    if config.keep_originals:
        matched = _exclude_first_occurrences(materialize_as_parquet(matched), parsed)
    return matched.select("doc_id", "line_no", "template_id")


def _masked_tokens(line: Column) -> Column:
    masked = regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    # A line containing only variables, such as a row of numbers, is content and is not masked.
    should_mask = line.rlike(_VARIABLE_MARKER_PATTERN) & masked.rlike(r"\p{L}")
    return split_words(when(should_mask, masked).otherwise(line))


def _parse_lines(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return each `line` with its `n_tokens`, its `leaf` and the hashes of its `fields`."""
    n_tokens = size("tokens")
    n_remaining = greatest(n_tokens - config.leading_tokens, lit(0))
    boundaries = [
        greatest(
            least(n_remaining, lit(i)),
            (n_remaining * float(i) / _NUM_FIELDS).cast("int"),
        )
        for i in range(_NUM_FIELDS + 1)
    ]
    fields = [
        xxhash64(F.slice("tokens", config.leading_tokens + 1 + start, end - start))
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return lines.withColumn("tokens", _masked_tokens(col("line"))).select(
        "doc_id",
        "line_no",
        "line",
        n_tokens.alias("n_tokens"),
        xxhash64(n_tokens, F.slice("tokens", 1, config.leading_tokens)).alias("leaf"),
        array(*fields).alias("fields"),
    )


def _node_id(fixed: tuple[int, ...]) -> Column:
    """Return the id of the child node shared by a leaf's lines with identical `fixed` fields."""
    bitmask = sum(1 << i for i in fixed)
    return xxhash64("leaf", lit(bitmask), *(col("fields")[i] for i in fixed))


def _prefilter_candidate_lines(parsed: DataFrame, config: TemplateConfig) -> DataFrame:
    """Cheaply filter out most non-template lines, with no false negatives.

    Fields are split round-robin into `open_fields + 1` bands, so at least one band has no wildcard.
    """
    n_bands = config.open_fields + 1
    band_hashes = [
        _node_id(tuple(range(band, _NUM_FIELDS, n_bands))) for band in range(n_bands)
    ]
    branches = parsed.select(
        "doc_id", "line_no", explode(array(*band_hashes)).alias("branch")
    )
    frequent_branches = (
        branches.groupBy("branch").count().filter(col("count") >= config.min_documents)
    )
    candidates = lookup_join(
        branches, frequent_branches.select("branch"), ["branch"], "left_semi"
    )
    return parsed.join(candidates, ["doc_id", "line_no"], "left_semi")


def _max_wildcard_fields(config: TemplateConfig) -> Column:
    max_for_length = floor((col("n_tokens") - 1) / _TOKENS_PER_WILDCARD_FIELD)
    return least(max_for_length, lit(config.open_fields))


def _min_fixed_tokens(config: TemplateConfig) -> Column:
    return ceil(col("n_tokens").cast("long") * config.min_fixed_percent / 100).cast(
        "int"
    )


def _sketch_bits(config: TemplateConfig) -> int:
    # A theta sketch is a bounded set that merges map-side. It is exact up to its capacity and never
    # estimates less than that once full, so a capacity above the threshold makes the check exact.
    return max(_MIN_SKETCH_BITS, config.min_documents.bit_length())


def _match_templates_by_field(
    candidates: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return `template_id` and `first_doc` for each distinct masked line with a recurring template."""
    n_wildcards = _max_wildcard_fields(config)
    sketch_bits = _sketch_bits(config)
    template_ids = coalesce(
        *(
            when(
                n_wildcards == n,
                array(
                    *map(_node_id, combinations(range(_NUM_FIELDS), _NUM_FIELDS - n))
                ),
            )
            for n in range(config.open_fields + 1)
        )
    )
    shapes = materialize_as_parquet(
        candidates.groupBy("shape", "n_tokens", "leaf", "fields").agg(
            theta_sketch_agg(col("doc_id").cast("long"), sketch_bits).alias(
                "documents"
            ),
            F.min("doc_id").alias("doc_id"),
        )
    )
    candidate_templates = shapes.withColumn("template_id", explode(template_ids))
    recurring_templates = (
        candidate_templates.groupBy("template_id")
        .agg(
            theta_sketch_estimate(theta_union_agg("documents", sketch_bits)).alias(
                "n_documents"
            ),
            F.min("doc_id").alias("first_doc"),
            count("*").alias("n_shapes"),
        )
        .filter(col("n_documents") >= config.min_documents)
    )
    best_template = F.min(struct("first_doc", -col("n_shapes"), "template_id"))
    return (
        lookup_join(candidate_templates, recurring_templates, ["template_id"])
        .groupBy("shape")
        .agg(best_template.alias("best"))
        .select("shape", "best.template_id", "best.first_doc")
    )


def _find_variable_leaves(parsed: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return leaves with enough lines, not all identical, where more tokens than fields may vary."""
    return (
        parsed.filter(
            col("n_tokens") - _min_fixed_tokens(config) > _max_wildcard_fields(config)
        )
        .groupBy("leaf")
        .agg(
            count("*").alias("n_lines"),
            (F.min("shape") < F.max("shape")).alias("is_varied"),
        )
        .filter(col("is_varied") & (col("n_lines") >= config.min_documents))
        .select("leaf")
    )


def _match_templates_by_token(
    lines: DataFrame, field_matches: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Match the remaining lines token by token. Output is as for `_match_templates_by_field`."""
    sketch_bits = _sketch_bits(config)
    tokens = _masked_tokens(col("line"))
    shapes = (
        lines.groupBy("shape", "leaf", _min_fixed_tokens(config).alias("n_fixed"))
        .agg(
            first("line").alias("line"),
            count("*").alias("n_lines"),
            theta_sketch_agg(col("doc_id").cast("long"), sketch_bits).alias(
                "documents"
            ),
            F.min("doc_id").alias("doc_id"),
        )
        .join(field_matches.select("shape", "template_id"), "shape", "left")
        .withColumn(
            "keys",
            transform(
                tokens, lambda token, position: xxhash64("leaf", position, token)
            ),
        )
        .drop("line")
    )
    return find_recurring_variants(
        materialize_as_parquet(shapes), config.min_documents, sketch_bits
    )


def _exclude_first_occurrences(matched: DataFrame, parsed: DataFrame) -> DataFrame:
    matched_counts = matched.groupBy("doc_id").agg(F.sum("n_tokens").alias("own"))
    total_counts = parsed.groupBy("doc_id").agg(F.sum("n_tokens").alias("total"))
    duplicates = materialize_as_parquet(
        matched_counts.join(total_counts, "doc_id")
        .filter("2 * own > total")
        .drop("total")
    )
    lines = matched.join(duplicates, "doc_id", "left")
    most_matched_doc = F.min(when(col("own") > 0, struct(-col("own"), "doc_id")))[
        "doc_id"
    ]
    canonical_doc = when(2 * count("own") >= count("*"), most_matched_doc).otherwise(
        F.min("first_doc")
    )
    canonical_docs = materialize_as_parquet(
        lines.groupBy("template_id").agg(canonical_doc.alias("keeper"))
    )
    return lookup_join(lines, canonical_docs, ["template_id"]).filter(
        "own IS NULL OR doc_id != keeper"
    )
