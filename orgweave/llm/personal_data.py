"""Finds personal data and secrets in texts.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
patterns and checks.  Secrets (passwords, keys, tokens) have no fixed form:
three labelers vote on every candidate, by its shape, by a list of
names it may be assigned to, and by the signs around it.  Expectation
maximisation estimates from all candidates how far each labeler can be trusted;
the probabilities it yields train the classifier that decides.

Only the counts of each combination of votes and features, at most
2^BITS rows, leave the cluster.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.text import documents, filled
from orgweave.session import shared_dir

# Runs begin where no character of theirs stands before, or where the last
# match ended; with possessive repeats this keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"""(?<![A-Za-z0-9_-])[A-Za-z_-]{2,32}+ ?[=:] ?["']?[A-Za-z0-9_+/-]{8,}+"""
    r"""|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,64}+[0-9])[A-Za-z0-9_+/-]{12,}+""",
}
KINDS = list(PATTERNS)

# A sign that every match of the kind holds; texts without it are not searched.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}

# Words in the names of settings that hold secrets.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "credential", "auth")

LABELERS = 3
BITS = LABELERS + 3


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _passes(kind: Column, found: Column) -> Column:
    """Whether a match of one of the fixed kinds passes its check."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    parts = F.transform(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when((kind == "card") & F.length(digits).between(13, 19), _passes_luhn(digits))
        .otherwise(False)
    )


def _evidence(found: Column, value: Column) -> Column:
    """Votes of the labelers (the lowest bits) and features of a candidate secret, as one number."""
    name = F.lower(F.substring(found, F.lit(1), F.length(found) - F.length(value)))
    votes = [
        value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length(value) >= 12),
        name.rlike("|".join(SECRET_NAMES)),
        name.rlike("[=:]"),
    ]
    features = [F.length(value) >= 16, value.rlike("[0-9].*[0-9].*[0-9]"), value.rlike("[0-9][A-Za-z]+[0-9]")]
    bits = [F.when(bit, 1 << n).otherwise(0) for n, bit in enumerate(votes + features)]
    return sum(bits[1:], bits[0])


def _likelihood(rates: list[float], code: int, first: int = 0) -> float:
    return prod(rate if code >> first + n & 1 else 1 - rate for n, rate in enumerate(rates))


def _rates(weights: dict[int, float], bits: range) -> list[float]:
    """How often each bit is set, one count of either value added."""
    total = sum(weights.values())
    return [(sum(w for code, w in weights.items() if code >> bit & 1) + 1) / (total + 2) for bit in bits]


def train_classifier(counts: dict[int, int], most_rounds: int = 200) -> list[bool]:
    """For each combination of votes and features, whether such a candidate is a secret.

    ``counts`` tells how many candidates show it.  At first each labeler
    is taken to be right four times in five.
    """
    prior, hits, alarms = 0.5, [0.8] * LABELERS, [0.2] * LABELERS
    chance: dict[int, float] = {}
    for _ in range(most_rounds):
        before = chance
        chance = {}
        for code in counts:
            yes, no = prior * _likelihood(hits, code), (1 - prior) * _likelihood(alarms, code)
            chance[code] = yes / (yes + no)
        if before and max(abs(chance[code] - before[code]) for code in counts) < 1e-6:
            break
        secret = {code: n * chance[code] for code, n in counts.items()}
        other = {code: n - secret[code] for code, n in counts.items()}
        prior = (sum(secret.values()) + 1) / (sum(counts.values()) + 2)
        hits, alarms = _rates(secret, range(LABELERS)), _rates(other, range(LABELERS))
    secret = {code: n * chance[code] for code, n in counts.items()}
    other = {code: n - secret[code] for code, n in counts.items()}
    yes, no = _rates(secret, range(BITS)), _rates(other, range(BITS))
    return [prior * _likelihood(yes, code) > (1 - prior) * _likelihood(no, code) for code in range(1 << BITS)]


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind, each with the number of characters since the last one."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    listed = F.transform(
        F.arrays_zip(F.regexp_extract_all(text, pattern, 0).alias("found"), gaps.alias("gap")),
        lambda match, nth: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), nth.alias("nth"), match["found"].alias("found"), match["gap"].alias("gap")
        ),
    )
    has_match = text.rlike(PATTERNS[kind])
    if kind in _SIGNS:
        has_match = F.contains(text, F.lit(_SIGNS[kind])) & has_match
    return F.when(has_match, listed).otherwise(F.array().cast("array<struct<kind:int,nth:int,found:string,gap:int>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (an array of kind, start, end) for every document.

    Starts and ends count characters; the end is exclusive.  Spans are ordered
    by kind (as in KINDS), then start.  Spans of one kind never overlap.

    A null or empty text has no spans.  Rows that repeat a doc_id, null
    included, are separate documents.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    matches = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), filled().alias("text")).select(
        "doc_id", "row", F.explode_outer(F.concat(*(_matches(F.col("text"), kind) for kind in KINDS))).alias("match")
    )
    value = F.regexp_extract("match.found", "[A-Za-z0-9_+/-]+$", 0)
    is_secret = F.col("match.kind") == KINDS.index("secret")
    matches = matches.select(
        "doc_id", "row", "match.*",
        F.when(is_secret, F.length(value)).otherwise(F.length("match.found")).alias("size"),
        F.when(is_secret, _evidence(F.col("match.found"), value)).alias("evidence"),
    ).checkpoint()
    counts = matches.where("evidence IS NOT NULL AND found IS NOT NULL").groupBy("evidence").count()
    verdicts = F.array(*map(F.lit, train_classifier({row.evidence: row["count"] for row in counts.collect()})))

    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    accepted = F.when(kind == "secret", F.get(verdicts, F.col("evidence"))).otherwise(_passes(kind, F.col("found")))
    end = F.expr("sum(gap + length(found)) OVER (PARTITION BY row, kind ORDER BY nth)")
    span = F.struct("kind", (F.col("end") - F.col("size")).alias("start"), "end")
    return (
        matches.repartition("row")
        .withColumns({"end": end, "accepted": F.col("found").isNotNull() & accepted})
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("accepted"), span))).alias("spans"))
        .select(
            "doc_id",
            F.transform(
                "spans",
                lambda s: F.struct(
                    F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
                ),
            ).alias("spans"),
        )
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
