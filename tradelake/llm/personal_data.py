"""Personal data in text, found and masked inside the JVM.

A regular expression proposes spans of each kind. Checks then confirm them:
number ranges, lengths, the Luhn digit of cards and the mod-97 remainder of bank
accounts. Words shortly before a span raise its score. E-mail and IP addresses,
cards and phone numbers that pass their check always count; the other kinds need
enough score. Long random strings count as secrets, such as access tokens, where the
words before them say so.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span that are searched for context words.
CONTEXT = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right Luhn digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        d = digits.substr(i, F.lit(1)).cast("int") * F.when((F.length(digits) - i) % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces leaves the remainder 1."""
    turned = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(F.lit(1), F.lit(4)))

    def take(rest: Column, i: Column) -> Column:
        value = F.conv(turned.substr(i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), take) == 1


def _small_parts(match: Column) -> Column:
    """Whether every number between the dots is at most 255."""
    return F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """``worth`` is the score of a confirmed span, 1 for kinds that need no more;
    a context word adds 0.4 and 0.5 is enough. ``hint`` is a cheap test that
    every text with a match passes. With ``steps`` the span is the pattern's first
    group and the search goes on so many characters after its start, so a wrong
    proposal hides no right one behind it."""

    name: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    context: str
    worth: float
    steps: int | None = None


#: Countries by the length of their bank accounts (IBAN), country code included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items())


# Possessive loops and the look-behinds only spare the matcher useless starts
# and deep stacks; what they match is the same without them.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), r"mail|contact|write", 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", _small_parts, r"\bip\b|address|host|server", 1.0),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}",
         lambda m: F.length(_digits(m)).between(16, 19) & luhn(_digits(m)), r"card|visa|credit|karte|carte|tarjeta", 1.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(8, 15),
         r"phone|call|\btel|fax|mobile", 1.0),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_ACCOUNT})(?![A-Za-z0-9])))[A-Z]{{2}}",
         r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]", lambda m: mod_97(F.regexp_replace(m, " ", "")), r"iban|account|konto|compte|cuenta|bank", 0.6, steps=2),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         r"[0-9]{3}-[0-9]{2}-[0-9]{4}", lambda m: F.lit(True), r"\bssn\b|social security", 0.2),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", r"[A-Za-z0-9+/_-]{20}",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), r"token|secret|passw|credential|\bapi|\bkey", 0.2),
)
#: Kinds whose confirmed spans always count.
CERTAIN = tuple(k.name for k in KINDS if k.worth >= 1)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, leftmost first: start and end in characters."""
    pattern = F.lit(kind.pattern)
    between, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(1 if kind.steps else 0))
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint, match: string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), pair["match"].alias("match"))
        at = start + kind.steps if kind.steps else end
        return F.struct(at.cast("long").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda b, m: F.struct(b.alias("between"), m.alias("match")))
    all_spans = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"])

    def score(span: Column) -> Column:
        before = F.lower(text.substr(F.greatest(span["start"] - CONTEXT, F.lit(0)).cast("int") + 1,
                                     F.least(span["start"], F.lit(CONTEXT)).cast("int")))
        return F.least(F.lit(1.0), F.lit(kind.worth) + F.when(before.rlike(kind.context), 0.4).otherwise(0.0))

    kept = F.filter(all_spans, lambda s: kind.confirms(s["match"]))
    scored = F.transform(kept, lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), score(s).alias("score")))
    possible = text.contains(kind.hint) if len(kind.hint) == 1 else text.rlike(kind.hint)
    return F.when(possible, F.filter(scored, lambda s: s["score"] >= 0.5)).otherwise(
        F.expr("cast(array() as array<struct<kind: string, start: bigint, end: bigint, score: double>>)"))


def with_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind and start.

    Positions count characters from 0 and ``end`` is exclusive. Spans of
    different kinds, and bank accounts, may overlap. A null text has none. A column named like the
    added one is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(spans_col, F.concat(*(_spans(text, kind) for kind in KINDS)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, as ``<EMAIL>``; of spans that
    overlap, the first names the whole stretch."""
    inner = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def put(state: Column, span: Column) -> Column:
        at, end = state["at"], -span["back"]
        gap = text.substr((at + 1).cast("int"), (span["start"] - at).cast("int"))
        out = F.when(span["start"] >= at, F.concat(state["out"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(at, end).alias("at"), out.alias("out"))
    rest = lambda s: F.concat(s["out"], text.substr((s["at"] + 1).cast("int"), F.length(text)))
    whole = F.aggregate(inner, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), put, rest)
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
