"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Once markup is stripped, an article is a span of long, closely spaced lines. Text lengths are
summed over a sliding window of lines: the sum rises sharply where an article begins and drops
to zero where it ends. The page's article markup is only used to choose among the resulting
spans.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from bassin.llm.batches import text_or_empty, with_measures
from bassin.llm.html_lines import Line, extract_page_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Text density settings. Lengths are summed over `window` lines. A span is dense if a sum reaches
    `surge` characters, or half the page's maximum sum if that is lower, so short articles are also detected.
    """

    window: int = 3
    surge: int = 200

    def __post_init__(self):
        if self.window < 2 or self.surge < 1:
            raise ValueError("a window has at least two lines, and surge is positive")


def with_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_col: str = "html",
) -> DataFrame:
    """Add or replace `text`, the main text of each full page, and `n_chars`, its length in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space
    in document order. Pages that are null, empty or contain only links and boilerplate yield an empty
    string. Rows are processed independently, without a shuffle, so duplicate rows get identical results.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_main_text(html, config) for html in html_batch.to_pylist()]]

    extracted = with_measures(
        pages, "text string", extract_batch, text_or_empty(html_col)
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    lines = extract_page_lines(html)
    content_lines = (
        line
        for start, stop in _select_content_spans(lines, config)
        for line in _trim_link_lines(lines[start:stop])
    )
    return " ".join(line.text for line in content_lines if line.text)


def find_dense_spans(
    lengths: Sequence[float], config: LineBlockConfig
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each run of nonzero window sums that reaches the density threshold."""
    prefix_sums = [0] * config.window + list(accumulate(lengths))
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[config.window :])
    ]
    threshold = min(config.surge, max(window_sums, default=0) / 2)
    start = 0
    for has_text, run in groupby(window_sums, key=bool):
        run = list(run)
        if has_text and max(run) >= threshold:
            yield start, start + len(run)
        start += len(run)


def _select_content_spans(
    lines: Sequence[Line], config: LineBlockConfig
) -> list[tuple[int, int]]:
    """Select the spans mostly inside article markup, if the longest has at least as much text as all dense non-article spans combined.

    Otherwise the markup may belong to a teaser, so every dense span is kept. Link text is not counted.
    """
    lengths = [line.plain_chars for line in lines]
    span_sizes = {
        span: sum(lengths[slice(*span)])
        for span in find_dense_spans(lengths, replace(config, surge=1))
    }
    article_lengths = [line.plain_chars * line.in_article for line in lines]
    article_spans = {
        span: size
        for span, size in span_sizes.items()
        if 2 * sum(article_lengths[slice(*span)]) > size
    }
    dense_spans = list(find_dense_spans(lengths, config))
    other_spans = [span for span in dense_spans if span not in article_spans]
    if max(article_spans.values(), default=0) >= sum(
        span_sizes[span] for span in other_spans
    ):
        return _merge_link_separated_spans(article_spans, lines)
    # If the article has a dense span, keep its short spans too.
    return (
        _merge_link_separated_spans(sorted([*article_spans, *other_spans]), lines)
        if len(other_spans) < len(dense_spans)
        else dense_spans
    )


def _merge_link_separated_spans(
    spans: Iterable[tuple[int, int]], lines: Sequence[Line]
) -> list[tuple[int, int]]:
    """Merge spans that are separated only by links within an article."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        while not lines[stop - 1].plain_chars:
            stop -= 1
        if merged and all(
            line.in_article
            for line in lines[merged[-1][1] - 1 : start + 1]
            if line.text
        ):
            start = merged.pop()[0]
        merged.append((start, stop))
    return merged


def _trim_link_lines(lines: Sequence[Line]) -> Sequence[Line]:
    text_indices = [index for index, line in enumerate(lines) if line.plain_chars]
    return lines[text_indices[0] : text_indices[-1] + 1] if text_indices else []
