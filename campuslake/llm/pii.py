"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby weigh them.

All of it is built from column expressions. Places come from cutting a text at the matches of a pattern:
the lengths of the cuts and matches add up to the begin of each match.

The patterns are possessive and start only where a run of their characters starts, so that a long run
without a match is read once and not once for each of its characters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.spans import let, match_begins


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)

    def place(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = d * 2
        return F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + place(i)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number's check digits fit: four characters to the end, letters as 10 to 35, rest 1."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(value < 58, rest * 10 + value - 48).otherwise(rest * 100 + value - 55) % 97

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


# length of an account number by country, check digits and country included
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _accounts() -> str:
    """Account numbers, in one piece or in groups of four, that end where their country's numbers do and not with the words after them."""
    def rest(n: int) -> str:
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")

    each = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, countries in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: the pattern, the text any match needs, the check and the words that go with it."""

    name: str
    pattern: str
    hint: str
    confirm: object = field(default=None)
    context: str = ""
    score: float = 0.5


# in the order in which spans are listed
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", None, "mail|contact|write|kontakt|correo|courriel", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]++\.[0-9]",
         lambda m: F.forall(F.split(m, "\\."), lambda p: p.cast("double") <= 255), "ip|host|server|address|adresse", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"(?:[0-9][\x20-]?){12}[0-9]",
         lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)), "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), "phone|call|tel|mobile|telefon", 0.6),
    Kind("iban", _accounts(), "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[ A-Z0-9]", mod_97, "iban|account|bank|konto|compte|cuenta", 0.8),
]

NEAR = 40
SPAN = "array<struct<kind: string, begin: int, end: int, score: double>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: code points from 0, end exclusive."""

    def place(found: Column) -> Column:
        def span(m: Column, begin: Column) -> Column:
            around = F.lower(F.substring(text, F.greatest(begin - NEAR, F.lit(0)) + 1, F.least(begin, F.lit(NEAR))))
            score = F.lit(kind.score) + F.when(around.rlike(kind.context), 0.2).otherwise(0.0)
            good = F.lit(True) if kind.confirm is None else kind.confirm(m)
            return F.when(good, F.struct(F.lit(kind.name).alias("kind"), begin.alias("begin"), (begin + F.length(m)).alias("end"), score.alias("score")))

        return F.filter(F.zip_with(found, match_begins(text, kind.pattern, found), span), lambda s: s.isNotNull())

    none = F.array().cast(SPAN)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.hint), let(matches, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS, spans: str = "pii_spans") -> DataFrame:
    """``docs`` with every confirmed span of every whole ``text`` in ``spans``, by kind as listed, then begin.

    A match that fails its check is dropped, without another try inside it. The score is the kind's own,
    raised where a word that goes with it stands shortly before. Null and empty texts have no spans; rows
    stay as they are, repeated ones too; a column already called ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(spans, F.concat(*(_spans(whole, k) for k in kinds)))


def redact(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Spans of different kinds that overlap are replaced together, under the name of the first. Null texts stay null.
    """
    found = find_personal_data(docs, text, kinds, "__spans")
    in_order = F.array_sort(F.transform("__spans", lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, s["begin"] - done["at"])
        more = F.when(s["begin"] >= done["at"], F.concat(done["text"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), more.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(in_order, start, step, lambda done: F.concat(done["text"], F.substr(F.col(text), done["at"] + 1)))
    return found.withColumn(text, F.when(F.size("__spans") > 0, clean).otherwise(F.col(text))).select(docs.columns)
