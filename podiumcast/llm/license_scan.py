"""Detect licences with ordered signature rules, using only built-in Spark functions.

Each text is tokenised once, and a keyword prefilter selects the few candidate rules. Their matches are
converted to word intervals, and overlapping intervals are resolved in two steps:

1. Drop any detection contained in another, such as ``cc by`` within ``cc by nc 4 0``. For identical
   intervals, keep the higher priority and break ties by rule order.
2. Drop any remaining detection that overlaps one of higher priority.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.llm.corpus import select_document_texts
from podiumcast.llm.license_rules import (
    NAME,
    QUALIFIED,
    SIGNATURES,
    STATEMENT,
    TEXT,
    VERSION,
    Signature,
)

# Confidence that a text states its terms of use, by detection priority.
CONFIDENCE = {STATEMENT: 0.6, NAME: 0.8, VERSION: 0.9, QUALIFIED: 0.95, TEXT: 0.99}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<number: int, label: string, priority: int, pinned: boolean, pattern: string>"


def _rules_by_keyword(signatures: Sequence[Signature]) -> Column:
    """Build a constant map from each keyword to its rules, with patterns anchored to word boundaries."""
    rules = defaultdict(list)
    for index, rule in enumerate(signatures):
        rules[rule.keyword].append(
            asdict(rule) | {"number": index, "pattern": f" (?:{rule.pattern})(?= )"}
        )
    return F.from_json(F.lit(json.dumps(rules)), f"map<string, array<{_RULE_SCHEMA}>>")


def _word_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match with its rule fields, ``start`` and ``end``. Unmatched texts get one row of nulls."""
    keywords = sorted({rule.keyword for rule in signatures})
    with_words = select_document_texts(docs).select(
        "doc_id",
        F.regexp_extract_all(
            F.lower(F.nvl("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
        ).alias("words"),
    )
    matched_keywords = F.array_distinct(
        F.filter("words", lambda word: word.isin(keywords))
    )
    with_rules = with_words.withColumn(
        "rules",
        F.flatten(
            F.transform(
                matched_keywords, lambda word: _rules_by_keyword(signatures)[word]
            )
        ),
    )
    padded_text = F.when(
        F.size("rules") > 0,
        F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
    )
    with_rules = with_rules.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "rules",
        padded_text.alias("spaced"),
    )

    # Record the gap in words since the rule's previous match, so a cumulative sum gives each match's offset.
    # This runs in linear time even if a text consists entirely of matches.
    def extract_matches(rule: Column) -> Column:
        matches = F.regexp_extract_all("spaced", rule["pattern"], 0)
        gaps = F.slice(F.split("spaced", rule["pattern"]), 1, F.size(matches))
        word_counts = F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.array(_word_count(gap), _word_count(match)),
        )
        return F.transform(
            word_counts,
            lambda counts, index: F.struct(
                rule.dropFields("pattern").alias("rule"),
                index.alias("nth"),
                counts[0].alias("gap"),
                counts[1].alias("length"),
            ),
        )

    matching_rules = F.filter(
        "rules", lambda rule: F.regexp_like("spaced", rule["pattern"])
    )
    match_rows = with_rules.select(
        "doc_id",
        "n_words",
        F.inline_outer(F.flatten(F.transform(matching_rules, extract_matches))),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "rule.number").orderBy("nth")
    )
    interval = (end - F.col("length")).alias("start"), end.alias("end")
    return match_rows.repartition("doc_id").select(
        "doc_id", "n_words", "rule.*", *interval
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Flag the matches to retain in a ``stands`` column. Running min/max windows avoid pairwise comparisons."""
    window = Window.partitionBy("doc_id", "pinned").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy("start", F.desc("end"), F.desc("priority"), "number")
    following = window.orderBy(F.desc("start"), "number")
    flagged = matches.withColumn(
        "outermost", F.nvl(F.max("end").over(preceding) < F.col("end"), F.lit(True))
    )

    def overlaps_higher_priority(priority: int) -> Column:
        is_higher_priority = F.col("outermost") & (F.col("priority") > priority)
        overlaps_left = F.max(F.when(is_higher_priority, F.col("end"))).over(
            preceding
        ) > F.col("start")
        overlaps_right = F.min(F.when(is_higher_priority, F.col("start"))).over(
            following
        ) < F.col("end")
        return (F.col("priority") == priority) & F.nvl(
            overlaps_left | overlaps_right, F.lit(False)
        )

    not_suppressed = F.col("outermost") & ~reduce(
        or_, map(overlaps_higher_priority, CONFIDENCE)
    )
    return flagged.withColumn(
        "stands", F.col("label").isNotNull() & (F.col("pinned") | not_suppressed)
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return each document's ``n_words``, ``detections``, sorted ``labels`` and a ``score`` from 0 to 1.

    A detection has zero-based word offsets ``start`` and ``end`` (exclusive), a ``label``, a ``priority`` and
    its rule's ``pinned`` flag. Words are runs of digits, letters and non-ASCII characters.
    The score is the ``CONFIDENCE`` of the highest-priority detection, or 0 if there are none.

    Null or empty texts have no words, and texts are never truncated. Rows are deduplicated by
    ``doc_id``, and rows with a null ``doc_id`` are dropped. Empty input returns no rows. Other columns
    are ignored.
    """
    if not signatures or any(rule.priority not in CONFIDENCE for rule in signatures):
        raise ValueError(
            f"Give at least one signature, and priorities among {list(CONFIDENCE)}."
        )
    confidence = F.create_map(
        *[F.lit(value) for entry in CONFIDENCE.items() for value in entry]
    )[F.col("priority")]

    def when_retained(value: Column) -> Column:
        return F.when(F.col("stands"), value)

    detection = F.struct("start", "end", "label", "priority", "pinned")
    return (
        _resolve_overlaps(_find_matches(docs, signatures))
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(F.collect_list(when_retained(detection))).alias("detections"),
            F.sort_array(F.collect_set(when_retained(F.col("label")))).alias("labels"),
            F.nvl(F.max(when_retained(confidence)), F.lit(0.0)).alias("score"),
        )
    )
