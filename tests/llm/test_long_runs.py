"""Personal data in long lists of numbers."""

import zlib

import numpy as np

from quayside.llm import pii


def test_spans_are_found_anywhere_in_a_long_run():
    weights = np.zeros((pii.WEIGHTS, len(pii.KINDS)))
    for tokens in range(1, pii.MAX_TOKENS + 1):  # a field that wants spans of three tokens
        weights[zlib.crc32(f"tokens {tokens}".encode()) % pii.WEIGHTS] = 1 if tokens == 3 else -1
    spans = pii.find_spans(" ".join("7" * 300), pii.SpanField(weights))
    assert [(start, end) for start, end, _ in spans] == [(6 * i, 6 * i + 5) for i in range(100)]


def test_a_long_span_is_judged_as_a_whole():
    text = f"{'7' * 299}x"
    weights = np.zeros((pii.WEIGHTS, len(pii.KINDS)))
    weights[zlib.crc32(b"ends 0a") % pii.WEIGHTS, 3] = 1  # a field that wants a digit first and a letter last
    assert (0, 300, 3) in pii.find_spans(text, pii.SpanField(weights))
