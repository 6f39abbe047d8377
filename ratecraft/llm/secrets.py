"""Find secrets in texts: fixed patterns, and random-looking strings by character models.

Two Markov models give the likelihood of each character after the one before it: one
for random strings, one for ordinary words and identifiers. A token whose
log-likelihood ratio is high enough is more likely random, and so a secret.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm.spans import Span, apart, find_spans, sample_texts, span_digest

KINDS = ("assign", "access", "hex")
RANDOM = "random"
#: Text slices whose tokens train the models, and their length.
TRAINING_ROWS, TRAINING_CHARS = 2000, 1000
#: Least log-likelihood ratio (natural logarithm) in all and per character.
MIN_RATIO, MIN_RATE = 12.0, 0.5

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SPELLINGS = (
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_", string.ascii_uppercase + string.digits,
    string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters,
)

#: Words that identifiers are made of, in texts of any language.
_NAMED = (
    "abstract access account action active adapter address after allow answer application archive argument array async author average backup balance base "
    "batch before begin binary block body boolean branch bridge browser buffer build button byte cache call cancel category change channel character check "
    "child class clear client close cluster code collection color column command comment common company complete component config configuration connection "
    "constant container content context control convert cookie copy count country create current customer data database date debug decimal default delete "
    "delivery description destination detail device dictionary directory disable display distance document domain double download driver duration element "
    "email empty enable encode engine entry error event example exception execute export extension factory failure feature field file filter final first "
    "flag folder font format frame function general generate global graph group handler hash header height hidden history host http icon identifier image "
    "import index info initial input insert instance integer interface internal invoice item iterator javascript join key keyboard label language last "
    "layout length level library license limit line link list listener load local location lock logger login looking machine manager mapping market master "
    "match maximum member memory menu message metadata method minimum mobile mode model module monitor mouse name native network node normal notification "
    "null number object offset open operation option order ordinary origin output owner package page parameter parent parser partition password path "
    "pattern payment percent permission person phone platform player plugin pointer policy position power prefix previous price primary print private "
    "process product profile program progress project property protocol provider proxy public query queue quick random range rate read record region "
    "register release remote remove render replace report request require reset resource response result retry return role root route row rule sample save "
    "schedule schema scope screen script search second section security select sequence serial server service session setting shared shipping signature "
    "simple single size socket sort source standard start state static status storage stream string style submit success summary support switch symbol "
    "system table target task template test text thread time timeout title toggle token total transaction transfer transform trigger type unique unit "
    "update upload usage user utility valid validate value variable vector version video view virtual visible warning weight widget width window worker "
    "wrapper write year zone "
).split()


def pattern_spans(text: str) -> list[Span]:
    """Secrets in a known form, leftmost and without overlap within a kind."""
    found = [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span(), True) for m in _HEX.finditer(text)]


@dataclass
class RandomStrings:
    """The log-likelihood ratio of every pair of adjacent characters, random against ordinary."""

    ratio: np.ndarray

    @classmethod
    def train(cls, secrets: list[str], ordinary: list[str]) -> RandomStrings:
        def model(tokens: list[str]) -> np.ndarray:
            codes = np.frombuffer(("\0" + "\0".join(tokens) + "\0").encode("ascii"), np.uint8)
            counts = np.full((128, 128), 0.05)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
            return np.log(counts / counts.sum(axis=1, keepdims=True))

        return cls(model(secrets) - model(ordinary))

    def scores(self, tokens: list[str]) -> np.ndarray:
        """The summed ratio of each token."""
        if not tokens:
            return np.zeros(0)
        codes = np.frombuffer(("\0" + "\0".join(tokens)).encode("ascii"), np.uint8)
        starts = np.flatnonzero(codes == 0)
        return np.add.reduceat(self.ratio[codes[:-1], codes[1:]], starts) - np.r_[self.ratio[codes[starts[1:] - 1], 0], 0]


def _mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def _identifier(rng: random.Random, words: list[str]) -> str:
    """Words joined as programs, paths and headings join them."""
    style = rng.randrange(6)
    if style < 2:
        found = "".join(w.capitalize() for w in words)
        return found if style else found[0].lower() + found[1:]
    return ("_".join(words), "-".join(words), "_".join(words).upper(), "/" + "/".join(words))[style - 2]


def labelled_samples(texts: list[str]) -> tuple[list[str], list[str]]:
    """Random strings (made up, and those the patterns find) and the ordinary tokens of the texts, also joined to identifiers.

    Tokens that are long or mix letters and digits may be secrets no pattern knows, so they count as neither.
    """
    rng = random.Random(3)
    secrets = ["".join(rng.choice(letters) for _ in range(rng.randint(16, 64))) for letters in _SPELLINGS for _ in range(1500)]
    ordinary = ["configuration_value", "get-user-profile", "MAX_RETRY_COUNT", "readStreamFromTable", "2024-01-31", "application/json", *_NAMED]
    for text in texts:
        found = pattern_spans(text)
        secrets += [m[0] for kind, a, b, _ in found if kind != "assign" for m in [_TOKEN.match(text, a, b)] if m]
        short = [("", *m.span(), False) for m in re.finditer(r"[A-Za-z0-9+/_=-]{4,}", text) if len(m[0]) < 16 and not _mixed(m[0])]
        ordinary += [text[a:b] for _, a, b, _ in apart(found, short)]
    words = [*(w.lower() for w in ordinary if w.isalpha()), *_NAMED * (1 + len(ordinary) // len(_NAMED) // 2)]
    for _ in range(4 * len(_SPELLINGS) * 1500):
        ordinary.append(_identifier(rng, [rng.choice(words) for _ in range(rng.randint(2, 5))]))
    return secrets, ordinary + [c * 40 for c in string.ascii_letters + "+/_=-" for _ in range(50)]


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every text: (doc_id, spans), one row per input row.

    A null or empty text has none. The models add tokens of 16 characters or more
    that touch no span of the patterns.
    """
    models = RandomStrings.train(*labelled_samples(sample_texts(docs, TRAINING_ROWS, TRAINING_CHARS, id_column, text_column)))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def find(texts: list[str]) -> list[list[Span]]:
        found, maybe = [], []
        for k, text in enumerate(texts):
            found.append(pattern_spans(text))
            for m in _TOKEN.finditer(text):
                maybe.append((k, *m.span(), m[0]))
        scores, more = shared.value.scores([x[3] for x in maybe]), [[] for _ in texts]
        for (k, a, b, _), score in zip(maybe, scores.tolist()):
            if score >= max(MIN_RATIO, MIN_RATE * (b - a)):
                more[k].append((RANDOM, a, b, False))
        return [base + apart(base, new) for base, new in zip(found, more)]

    return find_spans(docs, find, (*KINDS, RANDOM), id_column, text_column)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every row of `documents`."""
    return span_digest(secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet")), KINDS)
