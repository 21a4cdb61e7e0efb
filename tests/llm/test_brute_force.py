"""Corpus operators against plain, slow versions of themselves on small made-up rows."""

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import packing, pii, quality_classifier, quality_rules, shingle_join, warc
from quayside.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def partitions(items):
    """All ways to divide ``items`` into groups."""
    if not items:
        yield []
        return
    for rest in partitions(items[1:]):
        yield [[items[0]], *rest]
        for k, group in enumerate(rest):
            yield [*rest[:k], [items[0], *group], *rest[k + 1:]]


def test_packing_costs_little_more_than_the_best():
    capacities, draw = (8, 16, 32), random.Random(1)

    def cost(filled):
        size = min(c for c in capacities if c >= filled)
        return size + size ** 2 / packing.ATTENTION + packing.BIN_COST

    ours, least = [], []
    for _ in range(60):
        lengths = [draw.randint(1, 32) for _ in range(7)]
        bins, offsets, sizes = packing.pack(np.array(lengths), capacities)
        filled = np.bincount(bins, lengths)
        assert sizes.tolist() == [min(c for c in capacities if c >= f) for f in filled]
        for a, b in itertools.combinations(range(7), 2):
            assert bins[a] != bins[b] or offsets[a] + lengths[a] <= offsets[b] or offsets[b] + lengths[b] <= offsets[a]
        ours.append(sum(cost(f) for f in filled))
        least.append(min(sum(map(cost, map(sum, groups))) for groups in partitions(lengths) if max(map(sum, groups)) <= 32))
    assert sum(ours) <= 1.05 * sum(least) and all(a <= 1.5 * b for a, b in zip(ours, least))


def test_rules_count_what_they_say(spark):
    draw = random.Random(2)
    parts = ["the", "a#b", "$", "é", "漢字", "Ab", "x" * 30, "\xa0"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\n\n", "\u000b"]
    texts = [None, "", "\n", *("".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randint(1, 120))) for _ in range(80))]
    texts += [" ".join(f"{k}w" for k in range(n)) for n in (49, 50)]
    found = quality_rules.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k: k + 3]), []).append(k)
        repeated = {k + step for ks in places.values() if len(ks) > 1 for k in ks for step in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_pairs_of_features_are_summed_in_linear_time():
    draw = np.random.default_rng(3)
    machine = quality_classifier.FactorisationMachine(
        0.3, draw.normal(size=quality_classifier.FEATURES), draw.normal(size=(quality_classifier.FEATURES, quality_classifier.FACTORS)))
    index, value = draw.choice(quality_classifier.FEATURES, 12, replace=False), draw.normal(size=12)
    row = np.repeat([0, 1], [5, 7])
    for text, score in enumerate(machine._raw(row, index, value, 2)[0]):
        used = np.flatnonzero(row == text)
        pairs = sum(machine.factors[index[a]] @ machine.factors[index[b]] * value[a] * value[b] for a, b in itertools.combinations(used, 2))
        assert score == pytest.approx(0.3 + machine.weights[index[used]] @ value[used] + pairs)


def test_every_similar_pair_is_linked_and_no_other(spark):
    draw, texts = random.Random(4), []
    for _ in range(25):
        words = draw.choices("abcdefghijklmnop", k=draw.randint(3, 150))
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice("qrstuvw")
    sets = [{tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    near = {i: {j for j in range(len(texts)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    found = shingle_join.join_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == {i: len(js) for i, js in near.items()}
    for r in found:
        reached, new = set(), {r.doc_id}
        while new:
            reached |= new
            new = set().union(*(near[i] for i in new)) - reached
        assert r.class_id == min(reached) and r.kept == (r.class_id == r.doc_id)


def test_archives_hold_each_payload_once(spark):
    draw = random.Random(5)
    payloads = [None, "", "<p>é</p>", *("<html>" + "x y " * draw.randint(1, 400) for _ in range(12))]
    pages = {i: draw.choice(payloads) for i in range(0, 600, 3)}
    rows = spark.createDataFrame([(i, f"http://host/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    last = {(html or ""): i for i, html in sorted(pages.items())}
    found = {r.page_id: r for r in warc.read_archives(warc.archive_pages(rows, fresh_dir(spark, "warc"))).collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        data, first = (html or "").encode(), last[html or ""]
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == first else ("revisit", first))


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_patterns_find_what_their_definitions_match():
    draw = random.Random(6)
    # Made up for the test: fragments that often form addresses and numbers, or nearly do.
    parts = ["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "+49 ", "(0)", "7", "10", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "4111-1111", "é", "\n"]
    definitions = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15)]
    total = np.zeros(4, int)
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        want = [(*m.span(), kind) for kind, (pattern, holds) in enumerate(definitions) for m in re.finditer(pattern, text) if holds(m[0])]
        assert pii.pattern_spans(text) == sorted(want, key=lambda s: (s[0], s[2])), text
        total += np.bincount([kind for *_, kind in want], minlength=4)
    assert total.min() > 50


def test_the_random_field_chooses_the_best_division():
    text = "12 a@b 3.4 555-12 9x 77 +1"
    (run,) = pii._runs(text)
    field = pii.SpanField(np.random.default_rng(7).normal(size=(pii.WEIGHTS, len(pii.KINDS))))

    def score(start, stop, kind):
        return field.weights[pii._features(text, run[start][0], run[stop - 1][1], stop - start), kind].sum()

    def divisions(at):
        """(score, spans) of every way to choose spans from token ``at`` on."""
        if at == len(run):
            yield 0.0, []
            return
        yield from divisions(at + 1)
        for stop in range(at + 1, min(len(run), at + pii.MAX_TOKENS) + 1):
            best = max(range(len(pii.KINDS)), key=lambda kind: score(at, stop, kind))
            for rest, spans in divisions(stop):
                yield score(at, stop, best) + rest, [(run[at][0], run[stop - 1][1], best), *spans]

    assert field.spans(text, run) == max(divisions(0))[1]


def test_the_pipeline_packs_what_its_stages_keep(spark, odd):
    packed = corpus_pipeline.run(spark, odd).toPandas()
    documents = {r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    assert len(packed) and set(packed.doc_id.dropna()) <= documents
    packed = packed.sort_values(["bin_group", "bin", "bin_offset", "piece_length"])
    ends = packed.bin_offset + packed.piece_length
    same = packed.duplicated(["bin_group", "bin"])
    assert (packed.bin_offset[same] == ends.shift()[same]).all() and (ends <= packed.bin_capacity).all()
