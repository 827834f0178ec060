"""Personal data in texts.  All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from chartscope.llm import personal_data
from chartscope.llm.personal_data import KINDS, ShapeField, field_spans, fit_examples, pattern_spans

HELD_OUT = """\
My new number is {phone:(646) 555-0177}, call any time.
Bitte {phone:0221 5550 9876} anrufen
reach us at {phone:718-555-0155} or {phone:718-555-0156}
write to {email:postmaster@gateway} instead
see {ip:2001:db8:7::42} in the log
paid by card {card:5105.1051.0510.5100} yesterday
{card:4222-2222-2222-2229} was refused
On 2023-11-30 at 18:45 we sold 1,300 units of model 7.2.1.
Der Wert stieg von 1,5 auf 2,75 in 30 Tagen.
She read pages 210-230 of volume 12 on 03/04/2020.
fn::call(x, 12) returns 3.14 or 0x1F
Room 4711 opens at 08:15.""".splitlines()


@pytest.fixture(scope="module")
def field() -> ShapeField:
    return fit_examples(personal_data.example_lines())


def plain(line: str) -> str:
    return personal_data.MARKED.sub(lambda m: m[2], line)


def test_field_generalises_to_other_lines(field):
    kinds = []
    for line, found in zip(HELD_OUT, field_spans(field, list(map(plain, HELD_OUT)))):
        marked = personal_data.MARKED.findall(line)
        assert [plain(line)[start:end] for _, start, end in found] == [value for _, value in marked]
        kinds += [KINDS[kind] == name for (kind, _, _), (name, _) in zip(found, marked)]
    assert np.mean(kinds) > 0.85  # short runs of four digits may belong to a card or a phone


def plain_matches(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are defined, tried at every position."""
    luhn = lambda d: sum(sum(map(int, str(int(x) * (1 + i % 2)))) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]


def test_patterns_match_their_definition():
    rng = random.Random(6)
    parts = ["a.b", "@", "x-1.de", ".", "1", "42", "255", "256", " ", "-", "+", "+1", "(", ")", "4785380592391139",
             "4785380592391138", "0123 4567", "é", "😀", "\n", "\t"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_matches(text)
    assert pattern_spans("0" * 10_000 + "1.2.3.4") == [(1, 0, 10_007)]
    assert pattern_spans("a" * 1_000_000 + " " + "1" * 1_000_000) == []


def test_decoding_and_marginals_match_all_labellings():
    rng = np.random.default_rng(3)
    field = fit_examples(["call {phone:555 0134} or {email:a@b} now", "nothing 12 here", "see 1.2"])
    field.follow += rng.normal(0, 1, field.follow.shape)
    field.weights += rng.normal(0, 1, field.weights.shape)
    field.forget()
    words = [b"999", b"a@a", b"9999", b"aaaa"]
    scores = field.scores([words])[1:-1]
    every = list(itertools.product(range(field.LABELS), repeat=len(words)))
    value = [sum(scores[t, y] for t, y in enumerate(ys)) + sum(field.follow[a, b] for a, b in zip((0, *ys), (*ys, 0))) for ys in every]
    assert tuple(field.labels([words])[1:-1]) == every[int(np.argmax(value))]
    chance, pairs, total = field.marginals(scores)
    weight = np.exp(np.array(value) - total)
    assert weight.sum() == pytest.approx(1)
    for t in range(len(words)):
        assert chance[t] == pytest.approx([weight[[ys[t] == y for ys in every]].sum() for y in range(field.LABELS)])
    assert pairs.sum() == pytest.approx(len(words) + 1)


def test_certain_words_do_not_change_the_decoding(field):
    """One run over all words gives what the short runs give."""
    texts = [plain(line) for line in personal_data.example_lines()]
    words = [personal_data.word_shapes(text)[0] for text in texts]
    short = field.labels(words)
    slack, field.slack = field.slack, np.full_like(field.slack, 1e6)
    assert (field.labels(words) == short).all()
    field.slack = slack


def test_odd_rows(spark, field):
    number = "😀 call (415) 555-0134, or +1 (743) 555-3824"
    rows = [(1, number, "a"), (1, number, "a"), (None, "x@y.de", "b"), (2, None, None), (3, "", "c"), (4, "long " * 100_000 + number, "d"),
            ((1 << 60) + 1, " \n ", "e"), (5, "9" * 500_000, "f")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), field).collect()
    found = sorted(((row.doc_id, row.base, row.spans) for row in got), key=str)
    both = "phone:7:21,phone:26:43"
    assert found == sorted([(1, "phone:26:43", both), (1, "phone:26:43", both), (None, "email:0:6", "email:0:6"), (2, "", ""), (3, "", ""),
                            (4, "phone:500026:500043", "phone:500007:500021,phone:500026:500043"), ((1 << 60) + 1, "", ""), (5, "", "")], key=str)


def test_documents_keep_what_the_patterns_find(spark, sf001):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal_data.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = plain_matches(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for kind, _, _ in base) for k in range(4)]
        assert set(personal_data.span_names(base).split(",")) - {""} <= set(row.spans.split(","))
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), ShapeField()).count() == 0
