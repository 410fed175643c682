r"""Finding and masking personal data.

Regular expressions propose spans, validators confirm them, and words nearby
adjust a score. Four kinds always count once their validator agrees: e-mail
addresses, IPv4 addresses with parts up to 255, card numbers of 12 to 19 digits
that pass the Luhn check, and international phone numbers of 9 to 15 digits. Bank
account numbers (IBAN) have the length their country sets, so words or digits that
follow are not taken in, and must pass the mod-97 check. Numbers written like a US social
security number count only where a word nearby, before or after, speaks for them.

Offsets count code points; ``end`` is exclusive. A text is cut at the matches of an
expression, and the lengths of the pieces give the places. Long runs of digits or
letters cost linear time: an expression starts only where a run starts, and
separators inside a run are first swapped for one private character each, so that
the run is a single character class.

Null texts count as empty. Repeated rows and further columns change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

_JOIN = ""  # stands for a separator inside a run
# Length of account numbers by country.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}(?![0-9])" for length, codes in _IBAN_COUNTRIES.items()]
    # Other codes have no known length: the whole run counts.
    + [rf"(?!{'|'.join(_IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"]
)
_LOCAL = f"[A-Za-z0-9_%+{_JOIN}.-]"
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++{_JOIN}[A-Za-z0-9{_JOIN}-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9](?:{_JOIN}?[0-9]){{11}}[0-9{_JOIN}]*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Takes only the first four characters, so a number that starts within a rejected one is still found.
    "iban": rf"(?<![A-Za-z0-9])(?=({_IBAN}))[A-Z]{{2}}[0-9]{{2}}",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A cheap test that a text can hold the kind at all.
_HINTS = {
    "email": r"[A-Za-z0-9-]@[A-Za-z0-9-]|@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){11}",
    "phone": r"\+[0-9]",
    "iban": r"[A-Z]{2}[0-9]{2}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
}
# Separators inside a run: dots of a host name, single blanks or hyphens between digits.
_INNER = {
    "email": r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])",
    "card": r"(?<=[0-9])[\x20-](?=[0-9])",
}
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
_CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|credit|payment|tarjeta|carte|karte",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|account|konto|compte|cuenta",
    "ssn": "ssn|social|security|taxpayer",
}
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _spans(text: Column, kind: str) -> Column:
    """Kind, start, end and text of the matches of one expression, from left to right."""
    read = text
    if kind in _INNER:
        read = F.regexp_replace(F.translate(text, _JOIN, ""), _INNER[kind], _JOIN)
    between = F.transform(F.split(read, _PATTERNS[kind], -1), F.length)
    values = F.regexp_extract_all(read, F.lit(_PATTERNS[kind]), F.lit(1 if kind == "iban" else 0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        own = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        taken = F.lit(4) if kind == "iban" else F.length(pair["value"])
        return F.struct((begin + taken).alias("at"), F.concat(state["spans"], F.array(own)).alias("spans"))

    pairs = F.zip_with(
        F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )
    found = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, brings the digit sum to a multiple of 10."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number, its first four characters moved last, leaves 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - F.lit(55)
        return F.when(c == "", rest).when(c.rlike("[0-9]"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + letter) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def _scored(text: Column, kind: str, spans: Column) -> Column:
    """The valid spans with their score; a telling word just before or after adds 0.3."""

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, first + 1, span["start"] - first)
        near = F.lower(F.concat_ws("\n", before, F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARS))))
        points = F.lit(_SCORES[kind]) + F.when(near.rlike(_CONTEXT[kind]), 0.3).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
            F.least(points, F.lit(1.0)).alias("score"),
        )

    found = F.transform(F.filter(spans, lambda s: _is_valid(kind, s["value"])), score)
    return found if kind in BASE_KINDS else F.filter(found, lambda s: s["score"] >= MIN_SCORE)


def personal_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal``: spans ordered by start, then by kind as in ``KINDS``.

    A column of that name is replaced; all others stay as they are.
    """
    # The row stays apart while columns of this function's own stand beside it.
    whole = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = whole.withColumns({k: _spans(F.col("text"), k) for k in KINDS})
    found = F.array_sort(F.concat(*[_scored(F.col("text"), k, F.col(k)) for k in KINDS]))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c != "personal"]
    return whole.select(*kept, found.alias("personal"))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Of overlapping spans the first counts, and the rest of the later one goes too.
    """
    text = F.col("text").cast("string")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out")
        )

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substr(text, state["at"] + 1, F.length(text)))

    clean = F.when(F.size("personal") > 0, F.aggregate("personal", start, step, rest)).otherwise(text)
    found = personal_spans(documents.select(F.struct("*").alias("row"), "text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``: counts by kind and the spans."""
    found = personal_spans(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["rank"] < len(BASE_KINDS))
    counts = [
        F.size(F.filter("personal", _is_kind(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("personal")).alias("spans"),
        F.transform("personal", lambda s: s["score"]).alias("scores"),
    )
