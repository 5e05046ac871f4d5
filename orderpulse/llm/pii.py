"""Find personal data in texts with built-in expressions only.

Regular expressions propose spans. Checks confirm them: the Luhn sum for card numbers, the
remainder by 97 for IBANs, ranges for addresses. Each kind has a score that words
nearby can raise, and kinds that prove little by their form count only with such words.

Patterns use possessive quantifiers, so that a long run of digits or letters is read once.
Places of spans come from running sums, made in a few passes over the whole list, and texts are
read in short pages, so the time follows the length of a text however many spans it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """``hint``: what a text must hold for the pattern to be tried. ``context``: words that add 0.4 to ``score``."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


BASE = (
    # \G lets a match begin where the last one ended, within a run of the same characters.
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "[0-9][ -]?[0-9]", 0.8, "card|visa|mastercard|amex|credit|debit|cvv"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax|whatsapp"),
)
EXTRA = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.9, "iban|bank|account"),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", "[0-9]{3}[ .-][0-9]{4}", 0.3, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.3, "ssn|social security|tax id|national id"),
)
LEAST_SCORE = 0.6
_NEARBY = 40
_PAGE = 1024
_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    digits = F.reverse(_digits(text))
    values = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an IBAN, with letters as numbers from 10, leaves 1 when divided by 97."""
    plain = F.regexp_replace(text, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 1 << 30), F.substring(plain, 1, 4)), "")
    number = lambda c: F.when(c == "", None).when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda a, c: F.when(c == "", a).when(number(c) > 9, (a * 100 + number(c)) % 97).otherwise((a * 10 + number(c)) % 97)
    return F.aggregate(signs, F.lit(0), step) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    count = F.length(_digits(hit))
    if kind == "ip":
        # Long parts can't be 255 at most unless they begin with zeros.
        return F.forall(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return count.between(14, 19) & luhn(hit)
    if kind == "phone":
        return count.between(10, 15)
    return mod_97(hit) if kind == "iban" else F.lit(True)


def _running(values: Column, both: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, say by adding them up.

    Every pass combines a value with the one twice as far back as in the pass before, so the number
    of passes is the logarithm of the list's size.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    back = F.transform(passes, lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(back, values, lambda list_, d: F.transform(list_, lambda v, i: F.coalesce(both(v, F.get(list_, i - d)), v)))


def _pages(text: Column) -> Column:
    """The text in pages of equal length."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))


def _cut(pages: Column, start: Column, end: Column) -> Column:
    """The part of a paged text from ``start`` to ``end`` (code points, end exclusive), or to the text's end."""
    first = F.floor(start / _PAGE).cast("int")
    count = F.floor((end - 1) / _PAGE).cast("int") - first + 1
    return F.when(end > start, F.substring(F.array_join(F.slice(pages, first + 1, count), ""), start - first * _PAGE + 1, end - start)).otherwise("")


def _found(text: Column, pages: Column, kind: Kind, rank: int) -> Column:
    """The kind's confirmed spans, as code points from 0, end exclusive."""
    hits, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    ends = _running(F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda hit, gap: F.length(gap) + F.length(hit)), lambda a, b: a + b)
    placed = F.zip_with(hits, ends, lambda hit, end: F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))
    before = lambda s: _cut(pages, F.greatest(s["start"] - _NEARBY, F.lit(0)), s["start"])
    after = lambda s: _cut(pages, s["end"], s["end"] + _NEARBY)
    near = lambda s: F.lower(F.concat_ws(" ", before(s), after(s)))
    score = lambda s: F.lit(kind.score) + F.when(near(s).rlike(rf"\b({kind.context})"), 0.4).otherwise(0.0)
    spans = F.transform(
        F.filter(placed, lambda s: _confirmed(kind.name, s["hit"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), s["end"].alias("end"), F.least(score(s), F.lit(1.0)).alias("score"),
        ),
    )
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(_SPAN))


def _untouched(spans: Column, others: int) -> Column:
    """``spans``, sorted by start, without those of rank ``others`` or more that overlap one of a lower rank."""
    own = lambda value: F.transform(spans, lambda s: F.when(s["rank"] < others, value(s)))
    reached = _running(own(lambda s: s["end"]), F.greatest)
    following = F.reverse(_running(F.reverse(own(lambda s: s["start"])), F.least))
    # Zipped, so that neither list is worked out again for each span.
    near = F.zip_with(reached, following, lambda a, b: F.struct(a.alias("reached"), b.alias("following")))
    free = lambda s, n: (F.coalesce(n["reached"], F.lit(0)) <= s["start"]) & (F.coalesce(n["following"], s["end"]) >= s["end"])
    kept = F.zip_with(spans, near, lambda s, n: F.when((s["rank"] < others) | free(s, n), s))
    return F.filter(kept, lambda s: s.isNotNull())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: spans by start, then kind (a column of this name is replaced).

    A span has start and end (code points from 0, end exclusive), rank (the kind's place in
    BASE and EXTRA), kind and score. Matches of one kind never overlap; those of different
    kinds may, but further kinds are left out where they touch a base one. ``docs`` has
    ``text``; a null text has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hinted = text.rlike("|".join(f"(?:{kind.hint})" for kind in BASE + EXTRA))
    kept = docs.drop("pii", "_pages", "_spans").withColumn("_pages", F.when(hinted, _pages(text)))
    found = [_found(text, F.col("_pages"), kind, rank) for rank, kind in enumerate(BASE + EXTRA)]
    sure = F.filter(F.concat(*found), lambda s: (s["rank"] < len(BASE)) | (s["score"] >= LEAST_SCORE))
    kept = kept.withColumn("_spans", F.when(hinted, F.array_sort(sure)))
    none = F.array().cast(_SPAN)
    return kept.withColumn("pii", F.when(F.size("_spans") > 0, _untouched(F.col("_spans"), len(BASE))).otherwise(none)).drop("_pages", "_spans")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text`` and ``pii``) with each span of the text replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap become one, under the kind that begins first. Null texts stay null.
    """
    paged = docs.withColumn("_pages", F.when(F.size("pii") > 0, _pages(F.col("text"))))
    paged = paged.withColumn("_reached", F.when(F.size("pii") > 0, _running(F.transform("pii", lambda s: s["end"]), F.greatest)))
    reached = lambda i: F.coalesce(F.get("_reached", i), F.lit(0))
    mark = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    pieces = F.transform("pii", lambda s, i: F.when(s["start"] >= reached(i - 1), F.concat(_cut(F.col("_pages"), reached(i - 1), s["start"]), mark(s))).otherwise(""))
    rest = _cut(F.col("_pages"), reached(F.size("pii") - 1), F.length("text"))
    return paged.withColumn("text", F.when(F.size("pii") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col("text"))).drop("_pages", "_reached")
