"""Personal data in texts: patterns propose spans, check digits confirm them, context scores them.

Positions are code points with an exclusive end.  The patterns are written so
that matching takes linear time: repeated parts never give back what they took,
and a run of characters is tried from its start only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of an account number by country code.  Only a fixed length tells where a number ends and the next word begins.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())
#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Words near a span that make its kind more likely.
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "ip|host|server|address|adresse",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|handy",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8}
CONTEXT_BONUS = 0.1
CONTEXT_CHARS = 40
#: Matches placed in one go.  Adding to an array copies it, so long lists are placed piece by piece.
MATCHES_OF_A_PIECE = 500


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def step(total: Column, i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 check, letters counting 10 to 35."""
    moved = F.concat(F.substring(value, 5, 100), F.substring(value, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod97_valid(F.regexp_replace(value, " ", ""))
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _starts(between: Column, found: Column) -> Column:
    """Where each match starts, from the lengths of the matches and of the texts before them."""
    pieces = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / MATCHES_OF_A_PIECE).cast("int"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))

    def piece(i: Column) -> Column:
        part = lambda values: F.slice(values, i * MATCHES_OF_A_PIECE + 1, F.lit(MATCHES_OF_A_PIECE))
        steps = F.zip_with(part(found), part(between), lambda own, gap: F.struct(F.length(own).alias("own"), F.length(gap).alias("gap")))
        return F.aggregate(F.filter(steps, lambda step: step["own"].isNotNull()), zero, add)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        return F.struct((start + step["own"]).alias("at"), F.array_append(state["out"], start).alias("out"))

    def moved(placed: Column) -> Column:
        follow = lambda state, own: F.struct((state["at"] + own["at"]).alias("at"), F.array_append(state["out"], state["at"]).alias("out"))
        firsts = F.aggregate(placed, zero, follow)["out"]
        return F.flatten(F.zip_with(placed, firsts, lambda own, first: F.transform(own["out"], lambda x: x + first)))

    return _once(F.transform(pieces, piece), moved)


def _spans(text: Column, kind: str) -> Column:
    """Valid spans of one kind: start, rank of the kind, end, kind, score."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    rank = list(PATTERNS).index(kind)

    def scored(span: Column) -> Column:
        around = F.concat_ws(" ", F.right(span["before"], F.lit(CONTEXT_CHARS)), F.left(span["after"], F.lit(CONTEXT_CHARS)))
        bonus = F.when(F.lower(around).rlike(rf"\b(?:{CONTEXT[kind]})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), (span["start"] + F.length(span["value"])).alias("end"),
            F.lit(kind).alias("kind"), (F.lit(BASE_SCORE[kind]) + bonus).alias("score"),
        )

    def placed(match: Column) -> Column:
        between, values = match["between"], match["found"]
        return F.arrays_zip(
            values.alias("value"), F.slice(between, F.lit(1), F.size(values)).alias("before"),
            F.slice(between, F.lit(2), F.size(values)).alias("after"), _starts(between, values).alias("start"),
        )

    matched = F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between"))
    valid = F.filter(_once(matched, placed), lambda span: _valid(kind, span["value"]))
    return F.when(text.rlike(pattern), F.transform(valid, scored)).otherwise(nothing)


def find_personal_data(documents: DataFrame, text: str = "text", kinds: tuple[str, ...] = tuple(PATTERNS)) -> DataFrame:
    """``documents`` with findings: an array of (start, rank, end, kind, score) by start, then kind.

    Per kind, matches are leftmost and do not overlap; those that fail their
    check are dropped and the text inside them is not searched again.  Spans of
    different kinds may overlap.  Null and empty texts have no findings.  A
    column named findings in the input is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = [_spans(whole, kind) for kind in kinds]
    return documents.withColumn("findings", F.array_sort(F.concat(*spans)))


def listed(findings: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, all spans and their scores."""
    found = find_personal_data(documents.select("doc_id", "text")).select("doc_id", "findings")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        F.transform("findings", lambda s: s["score"]).alias("scores"),
    )
