"""Line deduplication with a fixed-depth parse tree based on Drain (He et al., 2017), using only DataFrame functions.

1. Mask obvious value tokens, such as numbers and addresses, with a wildcard.
2. Route each line to a leaf, first by token count and then by each of its leading tokens.
3. Within a leaf, discard fields that are much rarer at their position than the rest of the line, treating them as
   variables. The remaining fields form the line's template. Unlike Drain's merging, counting is order-independent.
4. Drop lines whose template occurs in enough documents.

Only line hashes are shuffled until the last step, which shuffles the documents once.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.evaluation import evaluate_once
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    join_document_results,
)
from creditgrove.llm.skew import join_lookup_table, with_group_aggregates
from creditgrove.llm.storage import materialize
from creditgrove.operators.columns import block_filter_pushdown

WILDCARD = "<*>"

# A token is treated as a value if it contains a digit or looks like an email address or URL.
_VALUE_MARKER_PATTERN = "[0-9@]|://"
_VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VALUE_MARKER_PATTERN})\S*"


class TemplateTree(NamedTuple):
    """Configuration for the template parse tree.

    ``leading_tokens`` is the number of tokens used to route a line to a leaf, and ``similarity`` is the minimum
    fraction of a line's fields that its template must retain. Each token is one field, except in lines with more than
    ``max_fields`` tokens, where adjacent tokens are grouped.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    max_fields: int = 16


def remove_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove from ``text`` the lines whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, the document with the smallest id keeps those lines, so heavily duplicated text is not lost
    from the corpus entirely. Every row is returned, with zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds. Blank lines are always kept, null texts stay null, and a text becomes empty if all
    its lines are removed. There is no limit on line or text length. Rows that share an id count as one document, and
    null ids sort last. Other columns are preserved, except that an existing ``removed_lines`` is replaced. Empty input
    produces no rows.
    """
    if min_documents < 2 or not 0 < tree.similarity <= 1:
        raise ValueError(
            "a template recurs in two or more documents, and the similarity must be above 0 and at most 1"
        )
    lines = materialize(
        _with_templates(_parse_lines(docs, tree), min_documents, tree.similarity),
        "templates",
    )
    template_stats = lines.groupBy("template").agg(
        F.count_distinct("doc").alias("documents"), F.min("doc").alias("first_doc")
    )
    lines_to_remove = join_lookup_table(
        lines, template_stats.where(F.col("documents") >= min_documents), "template"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.where(F.col("doc") > F.col("first_doc"))
    removals_by_doc = lines_to_remove.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("line_no")).alias("lines")
    )
    return join_document_results(
        docs,
        removals_by_doc,
        lambda removals: _remove_lines(F.col("text"), removals["lines"]),
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with its hashed tree path (``leaf``) and field hashes (``fields``)."""
    lines = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    tokenized = block_filter_pushdown(
        lines.select(
            *DOCUMENT_KEY_COLUMNS,
            "line_no",
            _tokenize_and_mask(F.col("line")).alias("tokens"),
        ),
        ["tokens"],
    )

    num_tokens = F.size("tokens")
    num_fields = F.least(num_tokens, F.lit(tree.max_fields))

    def hash_field(index: Column) -> Column:
        start, end = (
            (boundary * num_tokens.cast("long") / num_fields).cast("int")
            for boundary in (index, index + 1)
        )
        return F.hash(F.slice("tokens", start + 1, end - start))

    return tokenized.where(num_tokens > 0).select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        F.xxhash64(num_tokens, F.slice("tokens", 1, tree.leading_tokens)).alias("leaf"),
        F.transform(F.sequence(F.lit(0), num_fields - 1), hash_field).alias("fields"),
    )


def _tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line and mask values with wildcards. A line with only values is treated as data and left unmasked."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\S+"), 0)

    masked = tokenize(F.regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD))
    has_template = line.rlike(_VALUE_MARKER_PATTERN) & (
        F.size(F.array_remove(masked, WILDCARD)) > 0
    )
    return F.when(has_template, masked).otherwise(tokenize(line))


def _with_templates(lines: DataFrame, min_support: int, similarity: float) -> DataFrame:
    """Return the ``template`` hash of each line in which at least a ``similarity`` fraction of fields are frequent.

    A field is frequent if it occurs at the same position in at least ``min_support`` lines of the same leaf.
    """
    with_leaf_counts = with_group_aggregates(
        materialize(lines, "lines"), "leaf", leaf_lines=F.count("*")
    )
    candidates = materialize(
        with_leaf_counts.where(F.col("leaf_lines") >= min_support).drop("leaf_lines"),
        "candidates",
    )

    threshold = Fraction(similarity).limit_denominator(1000)
    min_fields = (
        F.ceil(F.size("fields") * threshold.numerator / threshold.denominator)
        .cast("int")
        .alias("needed")
    )
    exploded = candidates.select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        "leaf",
        min_fields,
        F.posexplode("fields").alias("place", "field"),
    )
    keyed_fields = exploded.select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        "needed",
        F.xxhash64("leaf", "place", "field").alias("cell"),
    )
    frequent_fields = with_group_aggregates(
        keyed_fields, "cell", support=F.count("*")
    ).where(F.col("support") >= min_support)

    fields_by_support = F.sort_array(
        F.collect_set(F.struct("support", "cell")), asc=False
    )
    line_fields = frequent_fields.groupBy(
        *DOCUMENT_KEY_COLUMNS, "line_no", "needed"
    ).agg(fields_by_support.alias("cells"))
    # The top ``needed`` fields by support are the line's core. Other fields also count as constants if they have
    # more than half the lowest support in the core.
    core_support = F.element_at("cells", F.col("needed"))["support"]
    constant_fields = F.filter(
        "cells", lambda field: 2 * field["support"] > core_support
    )
    templated_lines = line_fields.where(F.size("cells") >= F.col("needed"))
    return templated_lines.select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        F.xxhash64(constant_fields["cell"]).alias("template"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    cleaned_text = F.when(line_numbers.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )
    return F.struct(
        cleaned_text.alias("text"),
        F.coalesce(line_numbers, F.array()).alias("removed_lines"),
    )
