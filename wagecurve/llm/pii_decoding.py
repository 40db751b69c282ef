"""Tag texts of any length in overlapping windows and merge the predictions into spans."""

from collections.abc import Iterator, Sequence

import numpy as np

from wagecurve.llm.arrays import lengths_to_bounds
from wagecurve.llm.char_tagger import CharTagger, encode_symbols
from wagecurve.llm.pii_patterns import KINDS, Span, is_plausible, find_pattern_spans

# Each window tags only its core. Both margins provide context and are tagged by adjacent windows.
CORE, MARGIN = 448, 32
MIN_NEW_CHARACTERS = 6

_WINDOWS_PER_BATCH = 512


def find_all_spans(
    tagger: CharTagger, texts: Sequence[str]
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's sorted spans, flagging those found only by the tagger.

    Pattern matches are always kept. A predicted span is added if it is plausible for its kind and
    covers at least ``MIN_NEW_CHARACTERS`` characters outside any pattern match.
    """
    results = []
    for text, predicted_spans in zip(texts, predict_spans(tagger, texts)):
        pattern_spans = find_pattern_spans(text)
        is_unmatched = np.ones(len(text) if predicted_spans else 0, dtype=bool)
        for span in pattern_spans:
            is_unmatched[span.start : span.end] = False
        learned_spans = {
            span
            for span in predicted_spans
            if is_unmatched[span.start : span.end].sum() >= MIN_NEW_CHARACTERS
            and is_plausible(span.kind, text[span.start : span.end])
        }
        sorted_spans = sorted([*pattern_spans, *learned_spans], key=Span.order)
        results.append([(*span, span in learned_spans) for span in sorted_spans])
    return results


def predict_spans(tagger: CharTagger, texts: Sequence[str]) -> list[list[Span]]:
    """Return the tagger's predicted spans for each text. Windows never cross text boundaries.

    Each window is first decoded independently. The core scores of tagged windows and their
    neighbours are then concatenated and decoded as one path, so a span that crosses a window
    boundary is neither split nor duplicated.
    """
    window_counts = [-(-len(text) // CORE) for text in texts]
    window_to_text = np.repeat(np.arange(len(texts)), window_counts)
    core_start = CORE * (
        np.arange(len(window_to_text))
        - lengths_to_bounds(window_counts)[window_to_text]
    )
    padded = (
        text.ljust(count * CORE + MARGIN) for text, count in zip(texts, window_counts)
    )
    symbols = encode_symbols(" " * MARGIN + "".join(padded))
    window_start = CORE * np.arange(len(window_to_text)) + MARGIN * window_to_text

    def score_windows(windows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            starts = window_start[windows[start : start + _WINDOWS_PER_BATCH]]
            yield tagger.scores(symbols[np.arange(CORE + 2 * MARGIN)[:, None] + starts])

    spans = [[] for _ in texts]
    has_tags = [
        tagger.tags_anything(scores)
        for scores in score_windows(np.arange(len(window_to_text)))
    ]
    if not any(map(np.any, has_tags)):
        return spans
    has_tags = np.concatenate(has_tags)
    same_text_as_next = np.diff(window_to_text) == 0
    needs_decoding = has_tags.copy()
    needs_decoding[:-1] |= has_tags[1:] & same_text_as_next
    needs_decoding[1:] |= has_tags[:-1] & same_text_as_next
    windows = np.flatnonzero(needs_decoding)
    is_run_start = ~np.append(False, needs_decoding[:-1] & same_text_as_next)[windows]
    run_bounds = CORE * np.append(np.flatnonzero(is_run_start), len(windows))
    core_scores = [
        np.moveaxis(scores[MARGIN:-MARGIN], 2, 0) for scores in score_windows(windows)
    ]
    tags = tagger.best_tags(
        np.concatenate(core_scores).reshape(run_bounds[-1], -1), run_bounds
    )

    segment_bounds = np.union1d(run_bounds, np.flatnonzero(np.diff(tags)) + 1)
    for start, end in zip(segment_bounds, segment_bounds[1:]):
        window = windows[start // CORE]
        text_index = window_to_text[window]
        span_start = int(core_start[window] + start % CORE)
        span_end = min(span_start + int(end - start), len(texts[text_index]))
        if tags[start] and span_start < span_end:
            spans[text_index].append(Span(KINDS[tags[start] - 1], span_start, span_end))
    return spans
