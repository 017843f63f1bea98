"""Detect and redact personal data (PII), along with terms that could re-identify it.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers.
Redacting an entity is not enough if a nearby term, such as a rare surname, seldom occurs without
it. Over all term occurrences in the corpus, an entity e has information content IC(e) = -log p(e),
where p(e) is the fraction of occurrences near it. A term t discloses log(p(e | t) / p(e)) of that
information, where p(e | t) is the fraction of the term's occurrences in texts containing e.
If a term appears near an entity and exceeds the disclosure threshold, it is generalised to a
common prefix, or removed if no prefix is safe, in every text containing that entity. See
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", JASIST
2016.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from parcelflow.functions.columns import evaluate_once
from parcelflow.llm.rows import text_or_empty
from parcelflow.llm.spans import (
    paged_substring,
    let,
    find_match_spans,
    paginate,
    replace_spans,
)
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import StagedTable, spread, stage
from parcelflow.sources.storage import materialise

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# A term may be generalised to a prefix of one of these lengths, if that masks at least half of it.
_PREFIX_LENGTHS = (1, 2, 3)
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_FORM_KEYS = ("kept", "form")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        checksum = aggregate(
            weighted, lit(0), lambda acc, x: acc + x + (x > 9).cast("int")
        )
        return when(F.length(digits).between(16, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


class _EntityKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    mark: str | None = None


# Possessive quantifiers and anchoring to the start of a run keep matching linear on long runs.
# As a prefilter, a pattern runs only on texts that contain its `mark`, or a digit if it has none.
ENTITY_KINDS = {
    "email": _EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        "@",
    ),
    "ip": _EntityKind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _EntityKind(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _EntityKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        "+",
    ),
}


def entity_spans(text: Column) -> Column:
    """Return a text's PII spans with their `value` and `kind`, ordered by kind and then by start."""

    def find_spans(name: str, kind: _EntityKind, has_digit: Column) -> Column:
        valid = F.filter(
            find_match_spans(text, kind.pattern),
            lambda span: kind.is_valid(span["value"]),
        )
        labelled = transform(valid, lambda span: span.withField("kind", lit(name)))
        may_match = text.contains(kind.mark) if kind.mark else has_digit
        return when(may_match, labelled).otherwise(array())

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: concat(
            *(find_spans(*kind, has_digit) for kind in ENTITY_KINDS.items())
        ),
    )


def sanitise(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_disclosure: float = 0.9,
    context_chars: int = 100,
    min_texts: int = 1,
) -> DataFrame:
    """Return each row's `doc_id`, spans of `entities` and revealing `terms`, and `sanitised` text.

    A term is evaluated against an entity if it occurs within `context_chars` of it in any text. It
    is revealing if it discloses more than the fraction `max_disclosure` of the entity's information
    content, and the two co-occur in at least `min_texts` distinct texts. Raising `min_texts` reduces
    false positives on rare words, but also misses a surname that occurs once. In texts containing
    the entity, every mention of the term is counted and replaced, regardless of distance. Texts
    without PII are unchanged.

    Null texts are treated as empty, and texts are never truncated. Every input row produces an
    output row, and duplicates get the same result. Empty input produces no rows, and other columns
    are ignored.
    """
    text = col("text")
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    annotated = texts.select(
        "*",
        evaluate_once({"entities": entity_spans(text), "text_hash": xxhash64(text)}),
    )

    masked_text = replace_spans(
        text, col("entities"), lambda s: repeat(lit(" "), s["end"] - s["start"])
    )
    with_entities = annotated.where(size("entities") > 0)
    pii_docs = spread(
        materialise(
            with_entities.select(
                *_DOCUMENT_KEYS, "entities", masked_text.alias("blanked")
            )
        ),
        *_DOCUMENT_KEYS,
    )
    all_terms = texts.select(
        explode(regexp_extract_all(text, lit(_TERM_PATTERN), 0)).alias("term")
    )
    term_counts = all_terms.groupBy("term").agg(count("*").alias("occurrences"))
    vocabulary = stage(
        term_counts.withColumn("term", lower("term")), total=F.sum("occurrences")
    )
    revealing_terms = Lookup.of(
        _find_revealing_terms(
            pii_docs, vocabulary, context_chars, max_disclosure, min_texts
        )
    )

    affected_docs = Lookup.of(revealing_terms.table.select(*_DOCUMENT_KEYS).distinct())
    mentions = (
        affected_docs.join_unskewed(pii_docs, _DOCUMENT_KEYS, "left_semi")
        .select(
            *_DOCUMENT_KEYS, inline(find_match_spans(col("blanked"), _TERM_PATTERN))
        )
        .select(*_DOCUMENT_KEYS, "start", "end", lower("value").alias("term"))
    )
    term_span = struct("start", "end", lit("term").alias("kind"), "replacement")
    generalised = when(col("prefix") != "", concat("prefix", lit("*")))
    term_spans = Lookup.of(
        revealing_terms.join_unskewed(mentions, [*_DOCUMENT_KEYS, "term"], "inner")
        .dropDuplicates([*_DOCUMENT_KEYS, "start"])
        .withColumn("replacement", generalised.otherwise("[REMOVED]"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(term_span)).alias("terms"))
    )
    placeholders = transform(
        "entities",
        lambda span: span.dropFields("value").withField(
            "replacement", format_string("[%s]", upper(span["kind"]))
        ),
    )
    sanitised = replace_spans(
        text, concat(placeholders, "terms"), lambda s: s["replacement"]
    )
    return (
        term_spans.join_unskewed(annotated, _DOCUMENT_KEYS, "left")
        .withColumn("terms", coalesce("terms", array()))
        .select("doc_id", "entities", "terms", sanitised.alias("sanitised"))
    )


def _entity_key(entity: Column) -> Column:
    return xxhash64(entity["kind"], lower(entity["value"]))


def _find_neighbouring_terms(pii_docs: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per `entity` and nearby `term` occurrence, with the term's span."""

    def find_nearby_terms(pages: Column, entity: Column) -> Column:
        # Pad the context window by one character on each side to detect truncated terms.
        window_start = entity["start"] - context_chars
        window_end = entity["end"] + context_chars
        offset = greatest(window_start - 1, lit(0))
        terms = transform(
            let(
                paged_substring(pages, offset, window_end + 1),
                lambda context: find_match_spans(context, _TERM_PATTERN),
            ),
            lambda term: struct(
                _entity_key(entity).alias("entity"),
                lower(term["value"]).alias("term"),
                (offset + term["start"]).alias("start"),
                (offset + term["end"]).alias("end"),
            ),
        )
        return F.filter(
            terms,
            lambda term: (term["start"] >= window_start) & (term["end"] <= window_end),
        )

    def deduplicate_sorted(sorted_terms: Column) -> Column:
        return F.filter(
            sorted_terms, lambda term, i: ~term.eqNullSafe(get(sorted_terms, i - 1))
        )

    nearby_terms = let(
        paginate(col("blanked")),
        lambda pages: flatten(
            transform("entities", lambda entity: find_nearby_terms(pages, entity))
        ),
    )
    return pii_docs.select(inline(let(sort_array(nearby_terms), deduplicate_sorted)))


def _explode_term_forms(terms: DataFrame) -> DataFrame:
    """Explode terms into one row per `form`: a prefix of length `kept`, or the full term if 0."""
    lengths = F.filter(
        lit([0, *_PREFIX_LENGTHS]), lambda length: 2 * length <= F.length("term")
    )
    form = when(col("kept") > 0, left("term", "kept")).otherwise(col("term"))
    return terms.withColumn("kept", explode(lengths)).withColumn("form", form)


def _find_revealing_terms(
    pii_docs: DataFrame,
    vocabulary: StagedTable,
    context_chars: int,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return each document's revealing `term`s with their longest safe `prefix`, possibly empty."""
    pair_counts = materialise(
        _find_neighbouring_terms(pii_docs, context_chars)
        .groupBy("entity", "term")
        .agg(count("*").alias("beside"))
    )
    full_text = concat_ws(" ", "blanked", "entities.value")
    all_terms = regexp_extract_all(full_text, lit(_TERM_PATTERN), 0)
    entity_docs = stage(
        pii_docs.withColumn("size", size(all_terms))
        .withColumn(
            "entity", explode(array_distinct(transform("entities", _entity_key)))
        )
        .groupBy(*_DOCUMENT_KEYS, "entity")
        .agg(F.sum("size").alias("size"))
    )
    entity_stats = Lookup.of(
        pair_counts.groupBy("entity")
        .agg(F.sum("beside").alias("of_entity"))
        .join(
            entity_docs.rows.groupBy("entity").agg(F.sum("size").alias("of_texts")),
            "entity",
        )
    )
    forms = stage(
        _explode_term_forms(pair_counts).select("entity", *_FORM_KEYS).distinct()
    )
    nearby_forms = Lookup.of(forms.rows.select(*_FORM_KEYS).distinct())
    grouped_forms = _explode_term_forms(vocabulary.rows).groupBy(*_FORM_KEYS)
    corpus_counts = grouped_forms.agg(F.sum("occurrences").alias("of_form"))
    form_counts = Lookup.of(
        nearby_forms.join_unskewed(corpus_counts, _FORM_KEYS, "left_semi")
    )

    def exceeds_threshold(joint_count_column: str) -> Column:
        information_content = log(
            lit(vocabulary.figures["total"] or 1) / col("of_entity")
        )
        disclosure = information_content + log(col(joint_count_column) / col("of_form"))
        return disclosure > max_disclosure * information_content

    # Prune forms that would be safe even if they matched every term in the entity's texts.
    candidates = Lookup.of(
        entity_stats.join(form_counts.join(forms, _FORM_KEYS), ["entity"]).where(
            exceeds_threshold("of_texts")
        )
    )
    mentions = pii_docs.select(*_DOCUMENT_KEYS, explode(all_terms).alias("term"))
    cooccurrences = stage(
        _count_cooccurrences(
            candidates.select("entity", *_FORM_KEYS), entity_docs, mentions
        )
    )
    joint_counts = cooccurrences.rows.groupBy("entity", *_FORM_KEYS).agg(
        F.sum("mentions").alias("of_both"), count_distinct("text_hash").alias("texts")
    )
    unsafe_forms = Lookup.of(
        candidates.join_unskewed(joint_counts, ["entity", *_FORM_KEYS], "inner")
        .where(exceeds_threshold("of_both"))
        .select("entity", *_FORM_KEYS, "texts")
    )
    unsafe_terms = unsafe_forms.table.where(
        (col("kept") == 0) & (col("texts") >= min_texts)
    )
    replacement_forms = _explode_term_forms(
        unsafe_terms.select("entity", col("form").alias("term"))
    )
    safe_form = when(col("texts").isNull(), col("form")).otherwise("")
    checked_forms = unsafe_forms.join_unskewed(
        replacement_forms, ["entity", *_FORM_KEYS], "left"
    )
    prefixes = Lookup.of(
        checked_forms.groupBy("entity", "term").agg(F.max(safe_form).alias("prefix"))
    )

    # If a term reveals multiple entities in a text, use the shortest prefix, which is the safest.
    full_terms = cooccurrences.narrowed(
        lambda df: df.where("kept = 0").withColumnRenamed("form", "term")
    )
    doc_prefixes = prefixes.join(full_terms, ["entity", "term"], "inner")
    return doc_prefixes.groupBy(*_DOCUMENT_KEYS, "term").agg(
        F.min("prefix").alias("prefix")
    )


def _count_cooccurrences(
    candidates: Lookup, entity_docs: StagedTable, mentions: DataFrame
) -> DataFrame:
    """Count the `mentions` of each candidate `form` in each document that contains its `entity`.

    A frequent entity has many candidates, and a document listing many entities has many terms. To
    limit join fan-out, each document-entity pair expands the smaller side and probes the other.
    """
    term_counts = mentions.groupBy(*_DOCUMENT_KEYS, lower("term").alias("term")).count()
    doc_form_counts = Lookup.of(
        Lookup.of(candidates.table.select(*_FORM_KEYS).distinct())
        .join(_explode_term_forms(term_counts).drop("term"), _FORM_KEYS, "left_semi")
        .groupBy(*_DOCUMENT_KEYS, *_FORM_KEYS)
        .agg(F.sum("count").alias("mentions"))
    )
    candidate_counts = Lookup.of(
        candidates.table.groupBy("entity").agg(count("*").alias("suspects"))
    )
    pair_sizes = stage(candidate_counts.join(entity_docs, ["entity"], "inner"))
    has_few_candidates = col("suspects") <= col("size")
    by_entity = candidates.join(
        pair_sizes.where(has_few_candidates), ["entity"], "inner"
    )
    by_document = doc_form_counts.join(
        pair_sizes.where(~has_few_candidates), _DOCUMENT_KEYS, "inner"
    )
    return (
        doc_form_counts.join_unskewed(
            by_entity, [*_DOCUMENT_KEYS, *_FORM_KEYS], "inner"
        )
        .unionByName(candidates.join(by_document, ["entity", *_FORM_KEYS], "left_semi"))
        .drop("suspects", "size")
    )
