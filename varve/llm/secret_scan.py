"""Detect and redact credentials, including those inside nested URL, Unicode, base64 and compressed encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from varve.llm.batches import add_arrow_columns, sanitize_text
from varve.llm.layers import ANY_ENCODING, decode_layers

SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
# Kind reported for a region that was too large to decode fully and may contain undetected secrets.
UNREAD = "unread"


class Detector(NamedTuple):
    """Detects a secret in ``group`` of each leftmost, non-overlapping match, if at least ``min_length`` characters."""

    pattern: re.Pattern
    group: int
    min_length: int


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = {
    "assign": Detector(re.compile(ASSIGNMENT, re.ASCII), 2, 6),
    "access": Detector(re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": Detector(re.compile("[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*DETECTORS, UNREAD)
PREFILTER_PATTERN = "|".join(
    [ANY_ENCODING, *[detector.pattern.pattern for detector in DETECTORS.values()]]
)


def scan(
    docs: DataFrame, *, text_col: str = "text", whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with each secret's kind, code point span and the ``encodings`` applied to it.

    Secrets are sorted by start offset, then in ``KINDS`` order; end offsets are exclusive. Plaintext secrets have no
    encodings and are always reported. An encoded secret is omitted if another of the same kind already covers its
    span. A decompression bomb is reported with the kind "unread" rather than treated as clean. Null or empty text has
    no secrets. No shuffle is required.

    An assignment's span covers its value or, with ``whole_matches``, runs from its name to the end of its value.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[secrets for _, secrets in _scan_texts(texts, whole_matches)]]

    return add_arrow_columns(
        docs, [sanitize_text(text_col)], scan_batch, SECRETS_SCHEMA, slice_size=1 << 21
    )


def redact(
    docs: DataFrame, *, text_col: str = "text", placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Add the columns ``n_secrets`` and ``redacted``, the text with each secret replaced by ``placeholder``.

    Overlapping secrets share one placeholder, and all other text is unchanged. For null text, ``redacted`` is empty.
    """

    def redact_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *[
                    (len(secrets), _redact_text(text, secrets, placeholder))
                    for text, secrets in _scan_texts(texts)
                ]
            )
        )

    return add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        redact_batch,
        "n_secrets long, redacted string",
        slice_size=1 << 21,
    )


def find_secrets(text: str, whole_matches: bool = False) -> list[Secret]:
    secrets = []
    for layer, fully_decoded in decode_layers(text):
        for kind, (pattern, group, min_length) in DETECTORS.items():
            matches = [
                match
                for match in pattern.finditer(layer.text)
                if len(match[group]) >= min_length
            ]
            spans = [match.span(0 if whole_matches else group) for match in matches]
            secrets += [
                Secret(kind, *layer.origin(*span), layer.encodings()) for span in spans
            ]
        if not fully_decoded:
            secrets.append(
                Secret(UNREAD, *layer.origin(0, len(layer.text)), layer.encodings())
            )

    deduplicated = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for secret in sorted(
        secrets, key=lambda secret: (secret.start, -secret.end, len(secret.encodings))
    ):
        if not secret.encodings or secret.end > max_end_by_kind[secret.kind]:
            deduplicated.append(secret)
            max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)
    return sorted(
        deduplicated,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def _scan_texts(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[str, list[Secret]]]:
    """Yield each text with its secrets. A vectorized prefilter skips texts that match no secret or encoding pattern."""
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    for text, is_candidate in zip(texts.to_pylist(), candidate_mask):
        yield text, find_secrets(text, whole_matches) if is_candidate else []


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], placeholder]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])
