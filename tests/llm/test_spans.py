"""Spans that overlap none of others, and spelled-out addresses, on made-up strings."""

import itertools
import random
import re
import time

from ratecraft.llm import pii, spans


def test_apart_matches_comparing_all_spans():
    rng = random.Random(5)
    some = lambda n: [("x", a, a + rng.randint(1, 9), False) for a in (rng.randrange(200) for _ in range(n))]
    for _ in range(300):
        found, new = some(rng.randrange(12)), some(rng.randrange(12))
        assert spans.apart(found, new) == [s for s in new if all(s[2] <= f[1] or s[1] >= f[2] for f in found)]


def test_many_finds_in_one_text_take_little_time():
    many = [("x", 10 * k, 10 * k + 4, True) for k in range(100_000)]
    begin = time.perf_counter()
    assert len(spans.apart(many, [("y", a + 5, b + 5, False) for _, a, b, _ in many])) == len(many)
    assert time.perf_counter() - begin < 5


def test_spelled_addresses_match_every_reading():
    every = re.compile(r"[\w.%+-]+ ?[\[(]? ?(?:@|at) ?[\])]? ?[\w-]+(?: ?[\[(]? ?(?:\.|dot) ?[\])]? ?[\w-]+)+")
    parts = ["a", "dot", " dot ", ".", "do", "t", " ", "-", "[dot]"]
    for size in range(1, 6):
        for tail in itertools.product(parts, repeat=size):
            for value in ("me@" + "".join(tail), "atat" + "".join(tail)):
                assert pii.spelled_address(value) == bool(every.fullmatch(value)), value
    begin = time.perf_counter()
    assert not pii.spelled_address("ab@" + "xdot" * 2000 + "/")
    assert time.perf_counter() - begin < 5
