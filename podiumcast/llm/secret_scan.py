"""Detect credentials in text using known patterns and randomness tests on long tokens.

Every long run of key-like characters is a candidate, with the null hypothesis that it is random. A candidate
is discarded when the tests in :mod:`podiumcast.llm.randomness` find significant structure in it. Significance
is determined by the Benjamini-Hochberg procedure over the distinct candidates in the corpus, which bounds the
expected fraction of real keys among those discarded. Short candidates give weaker evidence than long ones,
so each length band has its own threshold.
"""

import math
import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podiumcast.llm.corpus import select_document_texts
from podiumcast.llm.randomness import infer_encoding, randomness_p_value
from podiumcast.llm.words import iter_blocks
from podiumcast.scratch import materialize

MIN_CANDIDATE_LENGTH = 20

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Known secret patterns, in order of precedence. Group 1 captures the secret value.
PATTERNS = {
    "assign": re.compile(
        rf"""(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile("(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile("([0-9a-f]{24,})"),
}
_MIN_VALUE_LENGTH = 6
_CANDIDATE_PATTERN = re.compile(f"([A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}})={{0,2}}")
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_KEYWORDS})|[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH}}}"
)

# Bucket on log scales: 10 p-value buckets per power of ten and 2 length bands per power of two.
# This caps the histogram at 301 by 62 bins, regardless of corpus size.
_STEPS_PER_DECADE = 10
_BANDS_PER_OCTAVE = 2
_FINDINGS_SCHEMA = """
    doc_id bigint,
    findings array<struct<
        kind: string, start: bigint, end: bigint, value_start: bigint, p_value: double, band: int, digest: bigint
    >>"""


def _scan_text(text: str) -> list[dict]:
    """Return pattern matches and any candidates they do not fully cover, sorted by start, then precedence."""
    findings, covered = [], bytearray(len(text))
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= _MIN_VALUE_LENGTH:
                findings.append(
                    {
                        "kind": kind,
                        "start": match.start(),
                        "end": match.end(),
                        "value_start": match.start(1),
                    }
                )
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for match in _CANDIDATE_PATTERN.finditer(text):
        if covered.find(0, *match.span(1)) >= 0 and (
            encoding := infer_encoding(match[1])
        ):
            findings.append(
                {
                    "kind": f"random_{encoding}",
                    "start": match.start(),
                    "end": match.end(),
                    "value_start": match.start(),
                    "p_value": randomness_p_value(match[1], encoding),
                    "band": int(_BANDS_PER_OCTAVE * math.log2(len(match[1]))),
                    "digest": xxhash.xxh3_64_intdigest(match[1].encode()) >> 1,
                }
            )
    return sorted(findings, key=lambda finding: finding["start"])


def _p_value_bucket(p_value: Column) -> Column:
    return F.floor(-_STEPS_PER_DECADE * F.log10(p_value))


def compute_fdr_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return, per ``band``, the lowest ``p_value`` bucket whose candidates count as non-random, if any.

    Candidates are deduplicated by ``digest``, so repeats count as a single test.
    """
    tests_df = candidates_df.select(
        "digest", "band", _p_value_bucket(F.col("p_value")).alias("step")
    ).distinct()
    histogram = sorted(tests_df.groupBy("band", "step").count().collect(), reverse=True)
    thresholds = {}
    for band, rows in groupby(histogram, key=lambda row: row["band"]):
        _, buckets, counts = zip(*rows)
        for bucket, discoveries in zip(buckets, accumulate(counts)):
            if 10 ** (
                -bucket / _STEPS_PER_DECADE
            ) <= false_discovery_rate * discoveries / sum(counts):
                thresholds[band] = bucket
    return thresholds


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each document's ``secrets``: an array of ``kind``, ``start``, ``end``, ``value_start`` and ``p_value``.

    Offsets are zero-based code point positions, and the end is exclusive. An ``assign`` span includes
    the variable name, and the secret itself begins at ``value_start``. Matches of ``PATTERNS`` are always
    reported and have no p-value; the randomness tests add the ``random_<encoding>`` kinds. Spans may
    overlap, and those with the same start follow the order of ``PATTERNS``.

    Null or empty texts have no secrets, and long texts are not truncated. Rows are deduplicated by
    ``doc_id``, and rows with a null ``doc_id`` are dropped. Empty input yields no rows. Other columns
    are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            texts = block["text"].cast(pa.large_binary())
            prefilter_mask = pc.match_substring_regex(
                texts, _PREFILTER_PATTERN
            ).to_pylist()
            findings = [
                _scan_text(text.as_py().decode(errors="replace")) if needs_scan else []
                for text, needs_scan in zip(texts, prefilter_mask)
            ]
            yield pa.record_batch(
                [block["doc_id"], pa.array(findings, schema.field("findings").type)],
                schema=schema,
            )

    scanned_df = materialize(
        select_document_texts(docs).mapInArrow(scan_partition, _FINDINGS_SCHEMA)
    )
    candidates_df = scanned_df.select(F.inline("findings")).where(
        F.col("p_value").isNotNull()
    )
    thresholds = compute_fdr_thresholds(candidates_df, false_discovery_rate)
    threshold_map = F.map_from_arrays(
        *[
            F.lit(list(items)).cast("array<int>")
            for items in (thresholds, thresholds.values())
        ]
    )

    def is_secret(finding: Column) -> Column:
        return F.coalesce(
            _p_value_bucket(finding["p_value"])
            < F.try_element_at(threshold_map, finding["band"]),
            F.lit(True),
        )

    def drop_internal_fields(finding: Column) -> Column:
        return finding.dropFields("band", "digest")

    return scanned_df.select(
        "doc_id",
        F.transform(F.filter("findings", is_secret), drop_internal_fields).alias(
            "secrets"
        ),
    )
