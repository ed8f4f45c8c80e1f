"""Personal data in texts, found by weak supervision."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import let, materialize, text_of

_NAME = r"[A-Za-z0-9._%+-]"
#: What each kind looks like. A match begins where a run of its first
#: characters begins or where the match before it ended; that finds the same
#: matches as trying every character, in time linear in the run. Possessive
#: repeats (``++``) keep no way back, so a run may have any length.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A number from 0 to 255.
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Kinds whose checked matches always count; the others need the classifier.
BASE = ("email", "ip", "card", "phone")
#: Words that tend to introduce personal data.
CUES = (
    "account", "address", "api", "call", "card", "contact", "email", "iban", "key", "login",
    "mail", "mobile", "pass", "password", "phone", "reach", "secret", "ssn", "tel", "token",
)
#: Endings of names that belong to documentation and test systems.
SAMPLE_NAMES = ("example", "localhost", "test", "invalid")
#: Characters read on each side of a match.
CONTEXT = 24
#: Matches whose places are added up together.
BLOCK = 256
ROUNDS = 30


def _ends(sizes: Column) -> Column:
    """Running totals of an array of numbers.

    Appending to an array copies it, so totals are run over blocks first and
    then inside each block.
    """
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, v: a + v)

    def run(first: Column, values: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(
            values, start,
            lambda acc, v: F.struct((acc["at"] + v).alias("at"), F.concat(acc["out"], F.array(acc["at"] + v)).alias("out")),
        )["out"]

    blocks = let(sizes, lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / BLOCK).cast("int")), lambda b: F.slice(s, b * BLOCK + 1, BLOCK)
    ))
    return let(blocks, lambda parts: let(
        run(F.lit(0), F.transform(parts, total)),
        lambda after: F.flatten(F.transform(parts, lambda part, i: run(F.get(after, i) - total(part), part))),
    ))


def _matches(kind: str) -> Column:
    """The matches in found_<kind> with their places and the text around them.

    Splitting by the pattern gives the text between matches; the lengths of
    those pieces and of the matches add up to the places in code points.
    """
    found = F.col("found_" + kind)
    text = lambda values, i: F.coalesce(F.get(values, i), F.lit(""))

    def with_places(gaps: Column) -> Column:
        ends = _ends(F.transform(found, lambda m, i: F.length(text(gaps, i)) + F.length(m)))
        near = F.transform(found, lambda m, i: F.struct(
            m.alias("value"),
            F.right(
                F.concat(F.right(text(gaps, i - 1), F.lit(CONTEXT)), text(found, i - 1), text(gaps, i)), F.lit(CONTEXT)
            ).alias("before"),
            F.left(F.concat(text(gaps, i + 1), text(found, i + 1)), F.lit(4)).alias("after"),
        ))
        return F.zip_with(near, ends, lambda m, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(m["value"])).alias("start"), end.alias("end"),
            m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"),
        ))

    return let(F.split("body", PATTERNS[kind], -1), with_places)


def _luhn(digits: Column) -> Column:
    """Whether the last digit fits the card checksum."""
    total = F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
                F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10
            ),
        ),
        F.lit(0),
        lambda a, d: a + F.coalesce(d, F.lit(0)),
    )
    return total % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a match meets the rule of its kind; failing ones are dropped."""
    kind, value = span["kind"], span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{_PART}(\.{_PART}){{3}}$"))
        .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .when(kind == "secret", value.rlike("[0-9]") & value.rlike("[A-Za-z]"))
        .otherwise(True)
    )


def _votes(span: Column) -> list[Column]:
    """What each labeler says of a match: 1 personal, 0 not, null no opinion.

    Two labelers look at the form, one at a gazetteer of sample names and two
    at the words around the match.
    """
    value, kind = F.lower(span["value"]), span["kind"]
    before, after = F.lower(span["before"]), F.lower(span["after"])
    cues = rf"(?<![a-z])({'|'.join(CUES)})(?![a-z])"
    mixed = F.length(F.regexp_replace(value, "[^0-9]", "")) >= 6
    return [
        F.when(kind.isin(*BASE), 1).when(mixed, 1).otherwise(0),
        F.when(value.rlike(r"(.)\1{5}|0123|1234567|abcdef"), 0).otherwise(1),
        F.when(value.rlike(rf"(^|[.@])({'|'.join(SAMPLE_NAMES)})$"), 0),
        F.when(before.rlike(cues), 1),
        F.when(before.rlike(r"[=:]\s*[\"']?$") | after.rlike(r"^[\"']"), 1).when(before.rlike(r"[/#_]$"), 0),
    ]


def _reliabilities(patterns: list[tuple[tuple, int]]) -> dict[tuple, float]:
    """Probability that a match is personal, for each pattern of votes.

    Expectation-maximisation for labelers that err independently: from the
    probabilities follow each labeler's hit and false-alarm rates, and from
    these new probabilities. ``patterns`` has a count for each pattern, at
    most three to the power of the number of labelers.
    """
    def start(votes):
        said = [v for v in votes if v is not None]
        return (sum(said) + 1) / (len(said) + 2)

    prob = {votes: start(votes) for votes, _ in patterns}
    for _ in range(ROUNDS):
        yes = sum(n * prob[v] for v, n in patterns)
        total = sum(n for _, n in patterns)
        prior = (yes + 1) / (total + 2)
        rates = []
        for i in range(len(patterns[0][0])):
            seen = [(v, n) for v, n in patterns if v[i] is not None]
            rate = []
            for weight in (lambda v: prob[v], lambda v: 1 - prob[v]):
                hit = sum(n * weight(v) for v, n in seen if v[i])
                rate.append((hit + 1) / (sum(n * weight(v) for v, n in seen) + 2))
            rates.append(rate)
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for v, (hit, alarm) in zip(votes, rates):
                if v is not None:
                    odds += math.log(hit / alarm) if v else math.log((1 - hit) / (1 - alarm))
            prob[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return prob


def _features(span: Column) -> list[Column]:
    """What the span classifier sees: the form and surroundings of a match."""
    value, before = span["value"], F.lower(span["before"])
    return [
        span["kind"].isin(*BASE),
        span["kind"] == "account",
        F.length(F.regexp_replace(value, "[^0-9]", "")) >= 6,
        F.length(value) >= 32,
        before.rlike("|".join(CUES)),
        before.rlike(r"[=:]\s*[\"']?$"),
        value.rlike("[_-]"),
    ]


def _fit(examples: list[tuple[tuple, float, int]]) -> list[float]:
    """Logistic regression on counted feature patterns with soft labels."""
    weights = [0.0] * (len(examples[0][0]) + 1)
    total = sum(n for _, _, n in examples)
    for _ in range(300):
        slope = [0.001 * w for w in weights]
        for features, label, n in examples:
            x = [1.0, *map(float, features)]
            z = sum(w * v for w, v in zip(weights, x))
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) - label
            slope = [s + error * v * n / total for s, v in zip(slope, x)]
        weights = [w - 1.0 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole text of every row of ``docs``.

    Patterns propose spans. Form, gazetteer and context labelers vote on each;
    the votes of all documents are counted by pattern, and expectation-
    maximisation turns those few counts into reliabilities and probabilities.
    A logistic classifier learns from the probabilities and decides on the
    open kinds (secret, account); matches of email, ip, card and phone that
    meet the rule of their kind always stay.

    All text work runs as SQL functions; the driver sees only counts of vote
    and feature patterns. Null text counts as empty. Rows that repeat an id
    are read each by itself. Columns of ``docs`` other than doc_id are not
    returned.

    Returns doc_id and spans, an array of (kind, start, end, score) in code
    points with the end exclusive, ordered by kind and start.
    """
    rows = docs.select("doc_id", text_of().alias("body"))
    every = []
    for kind in PATTERNS:
        found = F.regexp_extract_all("body", F.lit(PATTERNS[kind]), F.lit(0))
        rows = rows.withColumn("found_" + kind, found)
        every.append(F.when(F.size("found_" + kind) > 0, _matches(kind)).otherwise(
            F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>")
        ))
    judged = F.transform(
        F.filter(F.concat(*every), _holds),
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.array(*_votes(s)).alias("votes"), F.array(*_features(s)).alias("features"),
        ),
    )
    proposed = materialize(rows.select("doc_id", judged.alias("spans")), "personal_data")
    counts = (
        proposed.select(F.explode("spans").alias("s"))
        .groupBy("s.votes", "s.features").count().collect()
    )
    score = F.lit(0.0)
    weights = None
    if counts:
        patterns: dict[tuple, int] = {}
        for r in counts:
            patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
        prob = _reliabilities(list(patterns.items()))
        weights = _fit([(tuple(r["features"]), prob[tuple(r["votes"])], r["count"]) for r in counts])

    def scored(s: Column) -> Column:
        if weights is None:
            return score
        parts = [F.when(s["features"][i], F.lit(w)).otherwise(0.0) for i, w in enumerate(weights[1:])]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, parts, F.lit(weights[0]))))

    final = F.transform(
        "spans",
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), scored(s).alias("score")),
    )
    return proposed.select(
        "doc_id", F.filter(final, lambda s: s["kind"].isin(*BASE) | (s["score"] >= 0.5)).alias("spans")
    )
