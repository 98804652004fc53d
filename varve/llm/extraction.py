"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"
(2009). Words have positive scores and tags have negative scores, so the highest-scoring contiguous region is the
most text-heavy one.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from varve.llm.batches import add_arrow_columns, flat_map, sanitize_text
from varve.llm.markup import Token, tokenize_page

# For each token kind: its score at full confidence, and its prior probability of being content.
# The prior is weighted as a pseudocount of PRIOR_TOKENS tokens.
FULL_SCORE_AND_PRIOR = {
    "text": (1.0, 0.9),
    "link text": (1.0, 0.2),
    "inline": (-3.25, 0.98),
    "paragraph": (-3.25, 0.98),
    "link": (-3.25, 0.7),
    "list": (-3.25, 0.9),
    "table": (-3.25, 0.9),
    "box": (-6.5, 0.2),
    "furniture": (-3.25, 0.0),
    "landmark": (-100.0, 0.0),
}
PRIOR_TOKENS = 100
INLINE_KINDS = {"text", "link text", "inline", "link"}


def learn_weights(
    pages: DataFrame, *, html_col: str = "html", content_col: str | None = None
) -> dict[str, float]:
    """Learn a weight for each token kind from how often it is content across all labelled pages.

    Labels come from the ground-truth main text in ``content_col``, falling back to the page's <article> or <main>
    elements. Pages with neither are ignored. Pages are not deduplicated. If no page is labelled, the weights are
    derived from the priors alone.
    """
    content = sanitize_text(content_col) if content_col else lit("")
    labelled = pages.select(
        sanitize_text(html_col).alias("html"), content.alias("content")
    )
    counts = flat_map(labelled, _count_kinds, "kind string, inside long, total long")
    sums = counts.groupBy("kind").agg(F.sum("inside"), F.sum("total")).collect()
    return weights_from_counts(
        {kind: (content_count, total) for kind, content_count, total in sums}
    )


def weights_from_counts(counts: Mapping[str, tuple[int, int]]) -> dict[str, float]:
    """Scale word scores by the smoothed probability of being content, and tag penalties by its complement."""
    weights = {}
    for kind, (full_score, prior) in FULL_SCORE_AND_PRIOR.items():
        content_count, total = counts.get(kind, (0, 0))
        content_prob = (content_count + prior * PRIOR_TOKENS) / (total + PRIOR_TOKENS)
        weights[kind] = full_score * (
            content_prob if full_score > 0 else 1 - content_prob
        )
    return weights


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float], *, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the top-scoring region's blocks in page order, with entities decoded and whitespace collapsed.

    Boilerplate inside the region, such as an ad between two paragraphs, is dropped. Ties go to the first region.
    Null, empty and boilerplate-only pages produce an empty string. Does not shuffle.
    """
    extract = partial(main_text, weights=dict(weights))
    return add_arrow_columns(
        pages,
        [sanitize_text(html_col)],
        lambda html: [list(map(extract, html.to_pylist()))],
        "text string",
    )


def main_text(html: str, weights: Mapping[str, float]) -> str:
    tokens = tokenize_page(html)
    start, end = find_best_region(_score_token(token, weights) for token in tokens)
    # Expand to block boundaries so that a block starting or ending with a link is not truncated.
    while 0 < start < end and tokens[start - 1].kind in INLINE_KINDS:
        start -= 1
    while start < end < len(tokens) and tokens[end].kind in INLINE_KINDS:
        end += 1
    return " ".join(
        "".join(
            token.text if token.kind in INLINE_KINDS else " "
            for token in tokens[start:end]
        ).split()
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm); empty if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = position + 1, 0.0
        elif running_sum > best_sum:
            best_span = (start, position + 1)
            best_sum = running_sum
    return best_span


def _score_token(token: Token, weights: Mapping[str, float]) -> float:
    """Score a token. Inside a landmark, "box" and "furniture" tokens only separate blocks, so score as paragraphs."""
    kind = (
        "paragraph"
        if token.marked and token.kind in ("box", "furniture")
        else token.kind
    )
    return weights[kind] * (token.words if token.text else 1)


def _label_tokens(tokens: Sequence[Token], content: str) -> list[bool]:
    """Label content tokens using the region that best matches the ground truth, falling back to the page's markup."""
    if not content:
        return [token.marked for token in tokens]
    ground_truth = " ".join(content.split())
    start, end = find_best_region(
        token.words * (1 if " ".join(token.text.split()) in ground_truth else -1)
        for token in tokens
    )
    return [start <= position < end for position in range(len(tokens))]


def _count_kinds(pages: pa.Array, contents: pa.Array) -> list[list]:
    content_counts = Counter()
    total_counts = Counter()
    for html, content in zip(pages.to_pylist(), contents.to_pylist()):
        tokens = tokenize_page(html)
        labels = _label_tokens(tokens, content)
        for token, is_content in zip(tokens, labels) if any(labels) else ():
            count = token.words if token.text else 1
            total_counts[token.kind] += count
            content_counts[token.kind] += count * is_content
    return [
        list(total_counts),
        [content_counts[kind] for kind in total_counts],
        list(total_counts.values()),
    ]
