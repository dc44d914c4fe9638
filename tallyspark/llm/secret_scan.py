"""Find secrets in texts: keys that follow known forms, and strings too random to be words.

Known forms are matched by pattern. Other candidates are long runs of one character class. A
window slides over each, and the Shannon entropy inside it is kept up to date from counts:
one character leaves, one enters. Known forms and harmless parts are cut out of a candidate first,
so that a key beside them in a path still counts. What is left is reported when its entropy reaches
the limit of its class, unless an allow-list pattern describes it. All of it runs as Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

#: An assigned value counts from this length. Shorter ones are matched too and dropped
#: afterwards, since what a short match covers can't begin another.
LEAST_ASSIGNED = 12

#: Access keys of 18 characters or more, and hexadecimal runs of 16 or more.
KNOWN_FORMS = (("assign", ASSIGNED), ("access", "AKIA[A-Z0-9]{14,}"), ("hex", "[0-9a-f]{16,}"))


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` of at least ``window`` characters are candidates; one is random when
    some window of it has ``least_entropy`` bits a character."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    least_entropy: float


DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("random-hex", "(?<![A-Za-z0-9])[0-9A-F]{20,}(?![A-Za-z0-9])", DIGITS + "ABCDEF", 20, 3.0),
    CharacterClass("random-text", "[A-Za-z0-9+/_-]{20,}", DIGITS + UPPER + LOWER + "+/_-", 20, 3.85),
)

#: Parts of a candidate that are no secrets, whatever stands beside them: identifiers in UUID form,
#: the sample keys of AWS's manuals, runs of the alphabet (some leave letters out) or the digits, and placeholders.
HARMLESS = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[A-Za-z0-9+/]{30}EXAMPLEKEY",
    "(?i:abcdefgh" + "".join(f"{c}?" for c in LOWER[8:]) + ")",
    "0?12345678(?:90?)?",
    "(?i:example|placeholder|x{4,}|your[-_])",
)

#: Random-looking strings that are no secrets as a whole: plain numbers, and paths or names made of words.
ALLOWED = (
    r"[0-9_-]+",
    r"([A-Za-z]?[a-z]*[0-9]{0,4}[-_/+]+)*[A-Za-z]?[a-z]*[0-9]{0,4}",
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


#: Distances at which running sums are added up: after all below an array's size, each sum is complete.
DOUBLINGS = tuple(1 << k for k in range(30))


def _matches(text: Column, pattern: str) -> Column:
    """All matches, each with the text before it: ``array<struct<gap, value>>``; the last has no value."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))


def _found(text: Column, pattern: str) -> Column:
    """All matches with their places: ``array<struct<start, value>>``, code points from 0.

    A match ends after all gaps and matches up to it. These running sums are made by doubling:
    each adds the sum that stands 1, 2, 4 and so on places before it.
    """
    lengths = F.transform(
        F.filter(_matches(text, pattern), lambda x: x["value"].isNotNull()),
        lambda x: F.struct((F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value")),
    )

    def double(sums: Column, distance: Column) -> Column:
        def add(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(sums, i - distance)["end"], F.lit(0))
            return F.struct((x["end"] + before).alias("end"), x["value"].alias("value"))

        return F.when(distance < F.size(sums), F.transform(sums, add)).otherwise(sums)

    def placed(sums: Column) -> Column:
        return F.transform(
            sums, lambda x: F.struct((x["end"] - F.length(x["value"])).alias("start"), x["value"].alias("value"))
        )

    distances = F.array(*map(F.lit, DOUBLINGS))
    return F.when(text.rlike(pattern), F.aggregate(distances, lengths, double, placed))


def _spans(found: Column, rank: int, kind: str) -> Column:
    """The places in ``found`` as spans of one kind; an empty array where there are none."""
    spans = F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            (x["start"] + F.length(x["value"])).alias("end"),
        ),
    )
    return F.coalesce(spans, F.array()).cast(SPAN)


def _counts(value: Column) -> Column:
    """Whether a match of ``ASSIGNED`` has a value long enough to count."""
    return F.length(F.regexp_extract(value, ASSIGNED, 1)) >= LEAST_ASSIGNED


def _blanked(text: Column, pattern: str) -> Column:
    """``text`` with as many blanks in place of each match; assignments that don't count stay."""

    def blank(x: Column) -> Column:
        blanks = F.repeat(F.lit(" "), F.length(x["value"]))
        left = F.when(_counts(x["value"]), blanks).otherwise(x["value"]) if pattern == ASSIGNED else blanks
        return F.concat(x["gap"], F.coalesce(left, F.lit("")))

    return F.when(text.rlike(pattern), F.array_join(F.transform(_matches(text, pattern), blank), "")).otherwise(text)


def _pieces(runs: Column, of: CharacterClass, harmless: tuple[str, ...]) -> Column:
    """What is left of ``runs`` outside their harmless parts, where long enough."""

    def left(run: Column) -> Column:
        found = _found(_blanked(run["value"], "|".join(harmless)), of.pattern)
        moved = F.transform(found, lambda x: F.struct((run["start"] + x["start"]).alias("start"), x["value"].alias("value")))
        return F.coalesce(moved, F.array().cast("array<struct<start:int,value:string>>"))

    return F.flatten(F.transform(runs, left)) if harmless else runs


def most_entropy(value: Column, of: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits a character, of any full window of ``value``.

    Only counts are carried along: when a character enters or leaves, the sum of c * log2(c)
    changes by that one character's term. Values shorter than a window have entropy 0.
    """
    codes = F.transform(
        F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(of.alphabet), c)
    )
    leaving = F.concat(F.array_repeat(F.lit(0), of.window), codes)
    term = F.array(*(F.lit(c * log2(c) if c else 0.0) for c in range(of.window + 2)))
    state = F.struct(
        F.array_repeat(F.lit(0), len(of.alphabet)).alias("counts"),
        F.lit(0).alias("n"),
        F.lit(0.0).alias("sum"),
        F.lit(float(of.window * log2(of.window))).alias("least"),
    )

    def step(s: Column, x: Column) -> Column:
        new, old = x["new"], x["old"]
        had_old = F.when(old > 0, F.get(s["counts"], old - 1)).otherwise(F.lit(0))
        had_new = F.get(s["counts"], new - 1) - (new == old).cast("int")
        total = (
            s["sum"]
            + F.when(old > 0, F.get(term, had_old - 1) - F.get(term, had_old)).otherwise(F.lit(0.0))
            + F.get(term, had_new + 1)
            - F.get(term, had_new)
        )
        counts = F.transform(
            s["counts"], lambda c, i: c + (i == new - 1).cast("int") - (i == old - 1).cast("int")
        )
        full = s["n"] + 1 >= of.window
        return F.struct(
            counts.alias("counts"),
            (s["n"] + 1).alias("n"),
            total.alias("sum"),
            F.when(full, F.least(s["least"], total)).otherwise(s["least"]).alias("least"),
        )

    pairs = F.zip_with(
        codes, F.slice(leaving, 1, F.size(codes)), lambda new, old: F.struct(new.alias("new"), old.alias("old"))
    )
    return F.aggregate(pairs, state, step, lambda s: F.lit(log2(of.window)) - s["least"] / of.window)


def scan_secrets(
    docs: DataFrame,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
    harmless: tuple[str, ...] = HARMLESS,
) -> DataFrame:
    """Find the secrets in ``docs`` (``doc_id, text``): returns ``doc_id, known, random``.

    Both are arrays of ``struct<start, rank, kind, end>`` in order of place: code points from 0,
    the end exclusive. ``known`` has the matches of the known forms, each kind leftmost and
    non-overlapping, ``random`` the high-entropy strings outside of them. Null and empty texts
    have no secrets; repeated rows are scanned each; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = []
    for rank, (kind, pattern) in enumerate(KNOWN_FORMS):
        found = _found(text, pattern)
        if pattern == ASSIGNED:
            found = F.filter(found, lambda x: _counts(x["value"]))
        known.append(_spans(found, rank, kind))
    docs = docs.select("doc_id", F.array_sort(F.concat(*known)).alias("known"), text.alias("rest"))
    for _, pattern in KNOWN_FORMS:
        docs = docs.withColumn("rest", F.when(F.size("known") > 0, _blanked(F.col("rest"), pattern)).otherwise(F.col("rest")))
    random = []
    for rank, of in enumerate(classes, len(KNOWN_FORMS)):
        suspects = _pieces(_found(F.col("rest"), of.pattern), of, harmless)
        for pattern in allowed:
            suspects = F.filter(suspects, lambda x: ~x["value"].rlike(f"^(?:{pattern})$"))
        random.append(_spans(F.filter(suspects, lambda x: most_entropy(x["value"], of) >= of.least_entropy), rank, of.kind))
    return docs.select("doc_id", "known", F.array_sort(F.concat(*random)).alias("random"))
