"""The model that finds personal data beyond the fixed patterns. All numbers and addresses are made up."""

import itertools
import random

import numpy as np
import pytest

from shelfwise.llm import personal
from shelfwise.llm.crf import ALIKE, NEAR, OPEN, Graph, SkipChain


def enumerated(model, graph):
    """Label chances from the weight of every labelling."""
    n, labels = len(graph.features), model.words.shape[1]
    alone, chances = model._alone(graph), np.zeros((n, labels))
    for labelling in itertools.product(range(labels), repeat=n):
        if all(known in (OPEN, label) for known, label in zip(graph.known, labelling, strict=True)):
            score = sum(alone[i, label] for i, label in enumerate(labelling))
            score += sum(model.pairs[kind, labelling[a], labelling[b]] for a, b, kind in graph.links)
            chances[range(n), labelling] += np.exp(score)
    return chances / chances.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("loop, error", [(False, 1e-3), (True, 0.05)])
def test_messages_give_the_chances_of_all_labellings(loop, error):
    generator = np.random.default_rng(4)
    for _ in range(20):
        model = SkipChain(3)
        model.words = generator.normal(size=model.words.shape)
        model.pairs = generator.normal(size=model.pairs.shape, scale=0.5)
        links = [(0, 1, NEAR), (1, 2, ALIKE), (1, 3, NEAR), (3, 4, ALIKE)] + [(0, 4, ALIKE)] * loop
        graph = Graph([[0, 1 + i] for i in range(5)], links, [OPEN, OPEN, OPEN, OPEN, int(generator.integers(-1, 3))])
        assert model.infer(graph, rounds=60) == pytest.approx(enumerated(model, graph), abs=error)


def texts(count, seed):
    generator = random.Random(seed)

    def number(digits):
        return "".join(generator.choices("123456789", k=digits))

    for _ in range(count):
        kinds = [
            f"+1 ({number(3)}) {number(3)}-{number(4)}", f"jo.{number(2)}@mail.example.com", f"10.{number(2)}.7.{number(2)}",
            f"Version {number(1)}.0.", f"in 19{number(2)}", f"order {number(9)}", f"2024-05-1{number(1)} 10:30",
        ]
        yield " and ".join(f"{generator.choice(['see', 'was', 'had'])} {x}" for x in generator.sample(kinds, 4))


@pytest.fixture(scope="module")
def model():
    found = SkipChain(1 + len(personal.KINDS))
    found.fit([personal.lesson(text) for text in texts(150, seed=1)])
    return found


def found(text, model):
    return [(kind, text[a:b]) for kind, a, b in personal.added_spans(text, personal.base_spans(text), model)]


@pytest.mark.parametrize("again", ["1 (555) 010-9987", "(555) 010-9987", "555-010-9987", "555 010 9987", "5550109987"])
def test_a_phone_number_is_found_again_without_its_plus_sign(model, again):
    text = f"call +1 (555) 010-9987 in 1998. {'Some more words. ' * 50}Or had {again}, Version 2.0."
    assert found(text, model) == [("phone", again)]
    # Without the first mention nothing supports it.
    assert found(text.replace("+1 (555) 010-9987", "them"), model) == []


def test_an_address_is_found_again_without_its_domain(model):
    assert found("see jo.12@mail.example.com and had jo.12@intranet in 1998", model) == [("email", "jo.12@intranet")]


def test_nothing_is_added_to_texts_without_repeats(model):
    assert not any(found(text, model) for text in texts(200, seed=2))


def test_what_is_like_a_base_span_is_no_counterexample():
    text = "+1 555 010 9987 and 5550109987 and 1998"
    assert personal.lesson(text).known == [4, OPEN, 0]


@pytest.mark.parametrize("text", ["", "1 " * 100000, "7" * 200000, "(" * 100000 + "1", "1@" * 50000, "1.2.3.4 " * 20000])
def test_long_texts_of_one_pattern(model, text):
    found(text, model)
