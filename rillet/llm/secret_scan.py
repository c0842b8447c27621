"""Secret scan: find credentials in whole texts, with a random forest against false positives.

Candidates are runs of 16 or more key characters, and after a credential's name any
quoted or unbroken value of 6 or more characters.  Each is described by its
length and character classes, how usual its character transitions are, how much
of it dictionary words cover, whether it is part of a path or address, and the
words and signs beside it.  A random forest trained on labelled findings tells
secrets from long words, paths and identifiers.  The forest is trained by Spark ML
and applied inside one pass over the texts, so texts are never shuffled.

Defined results for odd input: a null text stays null, with no findings; repeated
rows are scanned alike; if the labelled findings are all of one class there is
nothing to train on, and a candidate counts as a secret if it is assigned to a
credential's name.
"""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import with_results, written

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_-])")
CREDENTIAL = r"(?:token|secret|passw(?:or)?d|pwd|api_?-?key|access_?-?key|private_?-?key|auth(?!or(?!i[sz])|entic(?!at))|credential|bearer)"
_ASSIGNED = re.compile(CREDENTIAL + r"[\w-]*[\"']?\s*(?:=>|[:=]|\s)\s*[\"']?$", re.IGNORECASE)
_NAMED = CREDENTIAL + r"[\w-]*[\"']?\s*(?:=>|[:=])\s*(?:(?:bearer|basic)\s+)?"
#: A value given to a credential's name: quoted, a parameter of an address, or unbroken.
VALUE = re.compile(r"(?P<parameter>[?&][\w-]*?)?" + _NAMED + r"""(?:(?P<quote>["'])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n]){6,})(?P=quote)"""
                   r"""|(?(parameter)(?P<part>[^\s"'&#]{6,})|(?P<plain>[^\s"']{5,}[^\s"'.,;:)\]}>])))""", re.IGNORECASE)
#: For Spark's ``rlike``: texts with a value given to a credential's name.
ASSIGNMENT = "(?i)" + _NAMED + r"(?:[\"'][^\"'\n]{6}|[^\s\"']{6})"
MASK = "[SECRET]"
#: Texts scanned before their results are packed.
SLICE = 128

FEATURES = ("length", "digits", "upper", "signs", "entropy", "transitions", "dictionary", "path", "assigned", "quoted",
            "hexadecimal", "word before", "word after")
#: Labelled findings that a neighbouring word needs to have a say.
LEAST_FINDINGS = 5


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word of two or more letters stands in all texts: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(re.findall(r"[^\W\d_]{2,}", value.as_py().lower()))
                if len(counts) > 100_000:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    column = F.col(f"`{text}`")
    return docs.where(column.isNotNull()).select(column.alias("text")).mapInArrow(count, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Language:
    """What ordinary words look like: character pairs and common words of the corpus."""

    pairs: dict[str, float]
    unseen: float
    words: frozenset[str]

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text", common: int = 20_000, most_pairs: int = 50_000) -> Language:
        """Counted over all texts; only the most frequent words and pairs are collected."""
        words = written(word_counts(docs, text))
        listed = words.where("length(word) > 2").orderBy(F.desc("n"), "word").limit(common).collect()
        pairs = written(words.select(F.explode(F.expr(
            "transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))")).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")))
        first = F.substr("pair", F.lit(1), F.lit(1)).alias("first")
        firsts = pairs.groupBy(first).agg(F.sum("n").alias("all"))
        top = pairs.orderBy(F.desc("n"), "pair").limit(most_pairs).select("pair", "n", first).join(firsts, "first").collect()
        return cls({r["pair"]: math.log((r["n"] + 1) / (r["all"] + 100)) for r in top}, math.log(1e-4),
                   frozenset(r["word"] for r in listed))

    def transitions(self, text: str) -> float:
        pairs = [self.pairs.get(a + b, self.unseen) for a, b in zip(text, text[1:])]
        return sum(pairs) / max(1, len(pairs))

    def coverage(self, text: str) -> float:
        """Share of characters covered by dictionary words, longest first from the left."""
        at = covered = 0
        while at < len(text):
            step = next((n for n in range(12, 2, -1) if text[at:at + n] in self.words), 0)
            covered += step
            at += step or 1
        return covered / max(1, len(text))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all that may be a secret, in order and apart from each other."""
    given = [m.span(next(k for k in ("quoted", "part", "plain") if m[k])) for m in VALUE.finditer(text)]
    spans, at = [], 0
    for start, end in (m.span() for m in CANDIDATE.finditer(text)):
        while at < len(given) and given[at][1] <= start:
            at += 1
        if at == len(given) or end <= given[at][0]:
            spans.append((start, end))
    return sorted(given + spans)


def neighbours(text: str, start: int, end: int) -> tuple[str, str]:
    """The words before and after a candidate, marked as such; empty if there is none nearby."""
    before = re.search(r"([^\W\d_]+)[\W\d_]*$", text[max(0, start - 40):start])
    after = re.match(r"[\W\d_]*([^\W\d_]+)", text[end:end + 40])
    return (f"<{before[1].lower()}" if before else ""), (f">{after[1].lower()}" if after else "")


def neighbour_odds(findings: list[tuple[str, int, int, int]]) -> dict[str, float]:
    """Logarithmic odds that a candidate next to a word is a secret, for words beside enough labelled findings."""
    beside: dict[str, list[int]] = {}
    for text, start, end, label in findings:
        for word in neighbours(text, start, end):
            beside.setdefault(word, []).append(label)
    return {word: math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
            for word, labels in beside.items() if word and len(labels) >= LEAST_FINDINGS}


def describe(text: str, start: int, end: int, language: Language, odds: dict[str, float]) -> list[float]:
    """The features of one candidate."""
    found, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    size, lower = len(found), found.lower()
    counts = np.array(list(Counter(found).values())) / size
    return [float(size), sum(map(str.isdigit, found)) / size, sum(map(str.isupper, found)) / size,
            sum(not c.isalnum() for c in found) / size, float(-(counts * np.log2(counts)).sum()),
            language.transitions(lower), language.coverage(lower),
            float(found.count("/") > 1 or bool(re.search(r"(?:://|[/\\.@])[^\s=]*$", before))),
            float(bool(_ASSIGNED.search(before))), float(before[-1:] in ("'", '"') and after in ("'", '"')),
            sum(c in "0123456789abcdefABCDEF-" for c in found) / size, *(odds.get(word, 0.0) for word in neighbours(text, start, end))]


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays; a leaf's feature is -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, model) -> Tree:
        """From a tree of a Spark ML model."""
        rows: list[list] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0.0, at, at, 0.0])
            if node.subtreeDepth() == 0:
                stats = list(node.impurityStats().stats())
                rows[at][4] = stats[1] / sum(stats)
            else:
                rows[at][:2] = node.split().featureIndex(), node.split().threshold()
                rows[at][2] = add(node.leftChild())
                rows[at][3] = add(node.rightChild())
            return at

        add(model._call_java("rootNode"))
        return cls(*map(np.array, zip(*rows)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        while (self.feature[at] >= 0).any():
            inner = self.feature[at] >= 0
            goes_left = rows[np.arange(len(rows)), self.feature[at]] <= self.threshold[at]
            at = np.where(inner, np.where(goes_left, self.left[at], self.right[at]), at)
        return self.chance[at]


@dataclass(frozen=True)
class Scanner:
    language: Language
    trees: tuple[Tree, ...]
    odds: dict[str, float]

    def findings(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each candidate."""
        spans = candidates(text or "")
        if not spans:
            return []
        rows = np.array([describe(text, a, b, self.language, self.odds) for a, b in spans])
        chance = np.mean([t.predict(rows) for t in self.trees], axis=0) if self.trees else rows[:, FEATURES.index("assigned")]
        return [(a, b, float(p)) for (a, b), p in zip(spans, chance)]


def bounded_sample(docs: DataFrame, text: str, rows: int) -> list[str]:
    """At most ``rows`` distinct texts, those with the smallest hashes: the same ones in every run."""
    column = F.col(f"`{text}`")
    hashed = docs.where(column.isNotNull()).select(column.alias("text"), F.xxhash64(column).alias("hash"))
    edge = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    return sorted(r["text"] for r in hashed.where(F.col("hash") <= edge).dropDuplicates(["hash"]).collect()) if edge is not None else []


#: How keys of well-known services start.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsru]_\w{36,}|github_pat_\w{40,}|glpat-[\w-]{20,}|xox[abeprs]-[\w-]{20,}"
                     r"|sk[-_][\w-]{20,}|AIza[\w-]{35}|eyJ[\w-]{17,}")


def is_key(text: str, start: int, end: int) -> bool:
    """Whether a value is a key by itself: in a known format, or one that keeps changing between capitals, small letters and digits."""
    value = text[start:end]
    if _ISSUED.fullmatch(value):
        return True
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return (20 <= len(value) <= 200 and {"0", "A", "a"} <= set(kinds) and changes >= 0.45 * len(value)
            and not re.search(r"://\S*$", text[max(0, start - 200):start]))


def labelled_findings(texts: list[str]) -> list[tuple[str, int, int, int]]:
    """Findings as text, start, end, and 1 for keys and for unbroken values with letters and digits given to a credential's name."""
    return [(text, a, b, int(is_key(text, a, b) or bool(
        _ASSIGNED.search(text[max(0, a - 40):a]) and re.fullmatch(r"(?=\D*\d)(?=.*[^\W\d_])\S+", text[a:b]))))
            for text in texts for a, b in candidates(text)]


#: How a value is given to a name: in code, shell lines and env files, settings and addresses.
FORMS = ('{name} = "{value}"', "export {name}={value}", "{name}: {value}", "see https://example.com/a/b?{name}={value}&page=2")
_NAMES = ("token", "API_KEY", "password", "client_secret", "DB_PASSWD", "access_key", "pwd")
_HEX, _KEY = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


_WORDS = ("required", "string", "optional", "undefined", "password", "function", "settings", "request", "username", "parameter",
          "monitor", "teacher", "garden", "dragon", "summer", "charlie")
_SIGNS = "!@$&#%*?-_"
#: Where identifiers and checksums stand that look like keys, with their number of hexadecimal digits.
PUBLIC_FORMS = (("commit {value}", 40), ("merged {value} into main", 40), ("revision: {value}", 40), ("git checkout {value}", 40),
                ("sha256: {value}", 64), ("checksum {value} of the file", 64), ("{value}  archive.tar.gz", 64), ("md5 {value}", 32),
                ("see {value} for it", 40), ("uuid {value}", 0), ('"id": "{value}"', 0), ("request {value} failed", 0))


def _password(rng: random.Random) -> str:
    """A short password: drawn signs, or a word with some letters changed and an end."""
    if rng.random() < 0.5:
        return "".join(rng.choices(_KEY + _SIGNS, k=rng.randint(6, 15))) + rng.choice(_SIGNS + _KEY)
    if rng.random() < 0.2:
        return f"{rng.choice(_WORDS)}{rng.randint(1, 99)}{rng.choice(_WORDS)}"
    word = rng.choice(_WORDS).translate(str.maketrans(dict(rng.sample([("o", "0"), ("a", "4"), ("e", "3"), ("i", "1")], 2))))
    return rng.choice((word, word.capitalize())) + rng.choice(("", *_SIGNS)) + str(rng.randint(1, 2030)) + rng.choice(("", "x", "!"))


def made_findings(rows: int = 100, seed: int = 5) -> list[tuple[str, int, int, int]]:
    """Labelled findings with drawn values in every form, since a corpus may hold secrets in one form only."""
    rng, found = random.Random(seed), []

    def put(form: str, value: str, label: int) -> None:
        text = form.format(name=rng.choice(_NAMES), value=value)
        found.append((text, text.rindex(value), text.rindex(value) + len(value), label))

    for _ in range(rows):
        for form in FORMS:
            put(form, "".join(rng.choices(rng.choice((_HEX, _KEY)), k=rng.randint(20, 48))), 1)
            put(form, _password(rng), 1)
            put(form, rng.choice(("{}", "{}_{}", "{}.{}", "{}()")).format(*rng.choices(_WORDS, k=2)), 0)
        for value in ("".join(rng.choices(_KEY, k=rng.randint(24, 48))), "AKIA" + "".join(rng.choices(_KEY[:26] + _KEY[-10:], k=16)),
                      "ghp_" + "".join(rng.choices(_KEY, k=36))):
            put("we use {value} for it", value, 1)
        for form, digits in PUBLIC_FORMS:
            put(form, "".join(rng.choices(_HEX, k=digits)) if digits else str(uuid.UUID(int=rng.getrandbits(128))), 0)
    return found


def train(docs: DataFrame, findings: list[tuple[str, int, int, int]], language: Language, trees: int = 24) -> Scanner:
    """Train the forest on labelled findings (text, start, end, 0 or 1)."""
    odds = neighbour_odds(findings)
    rows = [(float(label), describe(text, a, b, language, odds)) for text, a, b, label in findings]
    if len({label for label, _ in rows}) < 2:
        return Scanner(language, (), odds)
    frame = docs.sparkSession.createDataFrame(rows, "label double, features array<double>")
    model = RandomForestClassifier(numTrees=trees, maxDepth=5, seed=11, featureSubsetStrategy="3").fit(
        frame.select("label", array_to_vector("features").alias("features")))
    return Scanner(language, tuple(Tree.of(tree) for tree in model.trees), odds)


def fit(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> Scanner:
    """Learn words from all texts, and train on the findings in two bounded samples: any texts, and texts with a credential's assignment."""
    anyhow = bounded_sample(docs, text, sample_rows)
    assigned = bounded_sample(docs.where(F.col(f"`{text}`").rlike(ASSIGNMENT)), text, sample_rows)
    return train(docs, labelled_findings([*anyhow, *assigned]) + made_findings(), Language.of(docs, text))


_FOUND = pa.struct([("text", pa.string()), ("secrets", pa.list_(pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])))])


def masked(texts: pa.Array, scanner: Scanner, least: float = 0.5) -> pa.Array:
    """Each text with its secrets masked, and where they stood; few texts at a time are Python strings."""
    def scanned(value: str | None) -> dict:
        secrets = [hit for hit in scanner.findings(value) if hit[2] > least]
        if secrets:
            ends = [0, *(b for _, b, _ in secrets)]
            value = MASK.join(value[a:b] for a, b in zip(ends, [*(a for a, _, _ in secrets), len(value)]))
        return {"text": value, "secrets": [{"start": a, "length": b - a, "score": p} for a, b, p in secrets]}

    parts = [pa.array([scanned(t.as_py()) for t in texts.slice(at, SLICE)], _FOUND) for at in range(0, len(texts), SLICE)]
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def findings(text: Column, scanner: Scanner, least: float = 0.5) -> Column:
    """struct<text, secrets>: the text with secrets masked, and array<struct<start, length, score>> of them."""
    @F.arrow_udf("struct<text:string,secrets:array<struct<start:int,length:int,score:double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        return masked(texts, scanner, least)

    return scan(text)


def mask_secrets(docs: DataFrame, scanner: Scanner, text: str = "text") -> DataFrame:
    """Mask the secrets in ``text`` and add ``secrets``, where they stood."""
    told = with_results(docs, {"_told": findings(F.col(f"`{text}`"), scanner)})
    return with_results(told, {text: F.col("_told.text"), "secrets": F.col("_told.secrets")}).drop("_told")
