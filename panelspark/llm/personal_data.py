"""Personal data in texts: spans found by rules, votes and a trained classifier.

All work is DataFrame expressions. Four kinds (email, ip, card, phone) are
spans by definition, once their form is valid. Other candidates, such as long
numbers and quoted keys, are judged: regular expressions, word lists and the
words before a candidate vote on it, expectation-maximisation over the vote
patterns of the whole corpus estimates how reliable each voter is, and a
classifier trained on the resulting probabilities decides every span. Vote
patterns are few, whatever the number of texts, so they fit on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.quality_rules import let

KINDS = ("email", "ip", "card", "phone", "number", "secret")
# A match starts where a run of its first characters starts or right after the
# match before, and never gives characters back, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![\w-])",
    "secret": r"(?<=[=:]\x20?[\x22'])[A-Za-z0-9+/_-]{16,}+(?=[\x22'])",
}
BEFORE = 24  #: characters before a candidate that the context voters read
CONTEXT = r"(?i)(phone|tel\b|tel\.|call|mobile|fax|card|visa|account|iban|ssn|passport|licen[cs]e no|id no|token|secret|password|api.?key|contact)[^\n]{0,12}$"
PUBLIC = r"(?i)(version|isbn|issn|doi|page|vol\.?|no\.|year|©|\(c\))[^\n]{0,6}$"
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")  # leading digits of payment cards


def find(text: Column, kind: str) -> Column:
    """All matches of a kind: array of kind, start, end (code points) and value."""
    pattern, label = F.lit(PATTERNS[kind]), F.lit(kind)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def placed(values: Column) -> Column:
        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(label.alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

        pairs = F.zip_with(values, F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(F.size(values) == 0, empty).otherwise(placed(values)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(span: Column) -> Column:
    """Whether a match of the four defined kinds has a valid form."""
    value, count = span["value"], F.length(digits(span["value"]))

    def small(part: Column) -> Column:
        return let(F.regexp_replace(part, "^0+(?=[0-9])", ""), lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))

    return (F.when(span["kind"] == "email", True)
            .when(span["kind"] == "ip", F.forall(F.split(value, r"\."), small))
            .when(span["kind"] == "card", count.between(13, 19) & F.call_function("luhn_check", digits(value)))
            .when(span["kind"] == "phone", count.between(9, 15)).otherwise(False))


def voters(span: Column, before: Column) -> dict[str, Column]:
    """Each voter's opinion of a candidate: 1 personal, -1 not, 0 none."""
    value = digits(span["value"])
    issuer = F.lit(False)
    for prefix in ISSUERS:
        issuer = issuer | value.startswith(prefix)
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return {
        "form": vote(valid(span) | span["value"].rlike(r"^\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}$"), (span["kind"] == "number") & (F.length(value) < 9)),
        "issuer": vote(issuer & F.length(value).between(13, 19) & F.call_function("luhn_check", value), F.length(value).between(13, 19) & ~F.call_function("luhn_check", value)),
        "context": vote(before.rlike(CONTEXT), before.rlike(PUBLIC)),
        "entropy": vote((span["kind"] == "secret") & span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]"), span["value"].rlike(r"^(.)\1*$")),
    }


VOTERS = ("form", "issuer", "context", "entropy")


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that candidates of each vote pattern are personal, by expectation-maximisation.

    Voters are taken as independent given the truth. They start as right four
    times out of five, which also fixes which class is which; one pseudo-count
    of that belief stays in every estimate.
    """
    belief = [min(max(0.5 + 0.3 * sum(votes), 0.05), 0.95) for votes, _ in patterns]
    for _ in range(rounds):
        weight = sum(n for _, n in patterns) or 1
        prior = (sum(b * n for b, (_, n) in zip(belief, patterns)) + 1) / (weight + 2)
        odds = [math.log(prior / (1 - prior))] * len(patterns)
        for k in range(len(VOTERS)):
            for vote in (-1, 1):
                seen = [(b, n) for b, (votes, n) in zip(belief, patterns) if votes[k] == vote]
                yes, no = sum(b * n for b, n in seen), sum((1 - b) * n for b, n in seen)
                all_yes = sum(b * n for b, (_, n) in zip(belief, patterns))
                expected = (4, 1) if vote == 1 else (1, 4)
                step = math.log((yes + expected[0]) / (all_yes + 10)) - math.log((no + expected[1]) / (weight - all_yes + 10))
                odds = [o + step * (votes[k] == vote) for o, (votes, _) in zip(odds, patterns)]
        belief = [1 / (1 + math.exp(-min(max(o, -30), 30))) for o in odds]
    return belief


@dataclass
class SpanModel:
    """Logistic weights of a candidate's traits: its kind and each vote."""

    weights: dict[tuple[str, object], float]

    def accepts(self, span: Column, before: Column) -> Column:
        total = F.lit(self.weights.get(("bias", 0), 0.0))
        for kind in KINDS:
            total = total + F.when(span["kind"] == kind, self.weights.get(("kind", kind), 0.0)).otherwise(0.0)
        for name, vote in voters(span, before).items():
            yes, no = self.weights.get((name, 1), 0.0), self.weights.get((name, -1), 0.0)
            total = total + F.element_at(F.array(F.lit(no), F.lit(0.0), F.lit(yes)), vote + 2)
        return total > 0


def fit_spans(patterns: list[tuple[str, tuple[int, ...], int]], steps: int = 300) -> SpanModel:
    """Train the classifier on the estimated truth of each pattern, weighted by how often it occurs."""
    truth = reliabilities([(votes, n) for _, votes, n in patterns])
    total = sum(n for *_, n in patterns) or 1
    weights: dict[tuple[str, object], float] = {}
    traits = [[("bias", 0), ("kind", kind), *((name, v) for name, v in zip(VOTERS, votes) if v)] for kind, votes, _ in patterns]
    for _ in range(steps):
        slopes: dict[tuple[str, object], float] = {}
        for own, y, (*_, n) in zip(traits, truth, patterns):
            p = 1 / (1 + math.exp(-min(max(sum(weights.get(t, 0.0) for t in own), -30), 30)))
            for t in own:
                slopes[t] = slopes.get(t, 0.0) + (y - p) * n / total
        for t, slope in slopes.items():
            weights[t] = weights.get(t, 0.0) * 0.999 + 2.0 * slope
    return SpanModel(weights)


def candidates(text: Column) -> Column:
    """Matches of the judged kinds with the characters before them; most texts have none."""
    found = F.concat(find(text, "number"), find(text, "secret"))
    return F.transform(found, lambda s: F.struct(s.alias("span"), F.substring(text, F.greatest(s["start"] - BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(BEFORE))).alias("before")))


def train_spans(docs: DataFrame) -> SpanModel:
    """Fit voters and classifier on the candidates of all documents."""
    one = docs.select(F.explode(candidates(F.coalesce("text", F.lit("")))).alias("c"))
    votes = voters(F.col("c.span"), F.col("c.before"))
    counted = one.select(F.col("c.span.kind").alias("kind"), *(votes[name].alias(name) for name in VOTERS)).groupBy("kind", *VOTERS).count().collect()  # at most 6 * 3**4 rows
    return fit_spans(sorted((r["kind"], tuple(r[name] for name in VOTERS), r["count"]) for r in counted))


def add_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (kind, start, end, value) to every document.

    ``base_spans`` are the valid emails, ips, cards and phones, by kind in
    this order, then by start. ``spans`` also has the accepted candidates that
    overlap none of them. A null text has none. Input columns of
    the added names are replaced.
    """
    docs, text = docs.drop("base_spans", "spans"), F.coalesce("text", F.lit(""))
    base = F.concat(*(F.filter(find(text, kind), valid) for kind in KINDS[:4]))

    def judged(found: Column) -> Column:
        apart = lambda s: ~F.exists(found, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        more = F.filter(candidates(text), lambda c: apart(c["span"]) & model.accepts(c["span"], c["before"]))
        return F.struct(found.alias("base"), F.concat(found, F.transform(more, lambda c: c["span"])).alias("every"))

    return docs.withColumn("_spans", let(base, judged)).select(*docs.columns, F.col("_spans.base").alias("base_spans"), F.col("_spans.every").alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        mark = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(mark))).alias("parts"))

    def join(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), replace, join))
