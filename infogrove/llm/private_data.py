"""Find personal data in texts, also when it is disguised, and mask it."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.shared import map_texts
from infogrove.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
USER_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin at the start of a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
# Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿαγεηικνορστυχωϲϳ",
                      "ABEKMHOPCTYXIJSabekmhopctyxijsdgABEZHIKMNOPTYXCJayenikvopotuxwcj"))
# Disguises: bracketed at/dot, "at" or "dot" as words inside an address, spelled digits, and signs that
# only look like ASCII (full-width forms, other scripts' digits, lookalike letters).
DISGUISES = re.compile(
    r"(?P<at>\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
    r"|(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]+(?: dot |\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?)[A-Za-z]))"
    r"|(?P<dot>\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9]))"
    r"|\b(?P<word>zero|one|two|three|four|five|six|seven|eight|nine|plus)\b"
    # The space after "plus" goes with it, as a phone number has a digit right after its sign.
    r"(?:(?<=plus)\s+(?=\d|(?:zero|one|two|three|four|five|six|seven|eight|nine)\b))?"
    rf"|(?P<sign>[！-～{''.join(LOOKALIKES)}]|(?![0-9])\d)", re.IGNORECASE)
DISGUISED_SIGNS = frozenset([*LOOKALIKES, *map(chr, range(0xFF01, 0xFF5F)),
                             *(c for c in map(chr, range(0x80, 0x20000)) if c.isdecimal())])
BRACKETED = re.compile(rb"[\[({<]\s?(?:[aA][tT]|@|[dD][oO][tT]|\.)\s?[\])}>]")
# Lower-cases ASCII letters and makes all other bytes white space.
LETTERS_ONLY = bytes(c if chr(c).isalpha() and c < 128 else 32 for c in bytes(range(256)).lower())
NOT_DIGITS = bytes(c for c in range(256) if chr(c) not in "0123456789")
SPELLED = frozenset(w.encode() for w in DIGIT_WORDS)
# An IP address has at least four digits; cards and phone numbers have more.
FEWEST_DIGITS = 4


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that text without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in USER_SIGNS:
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        # Signs before a failed @ cannot belong to a later address: @ is not one of them.
        free = max(free, at + 1)
        at = text.find("@", free)


def find_plain(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the identifiers written out in ``text``, in code points.

    Per kind, matches are taken from the left without overlap; a match that
    fails its check (address parts above 255, card length or checksum, phone
    length) is dropped and not tried again from a later start.
    """
    found = [(start, "email", end) for start, end in emails(text)]
    found += [(m.start(), "ip", m.end()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text)
                  if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


def uncover(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """``text`` with disguises written out, and where each replaced part lies.

    Returns the new text and, per replacement, its start there, its start in the
    source and its end in the source.
    """
    parts, new_at, starts, ends, done, length = [], [], [], [], 0, 0
    for m in DISGUISES.finditer(text):
        if m["at"]:
            plain = "@"
        elif m["dot"]:
            plain = "."
        elif m["word"]:
            plain = DIGIT_WORDS[m["word"].casefold()]
        else:
            sign = m["sign"]
            plain = LOOKALIKES.get(sign) or (str(unicodedata.digit(sign)) if sign.isdecimal()
                                             else unicodedata.normalize("NFKC", sign))
        parts += [text[done:m.start()], plain]
        length += m.start() - done
        new_at.append(length)
        starts.append(m.start())
        ends.append(m.end())
        length += len(plain)
        done = m.end()
    return "".join([*parts, text[done:]]), new_at, starts, ends


def may_hide(text: str) -> bool:
    """Whether disguises could complete an identifier: a cheap test that never misses one."""
    data = text.encode()
    words = data.translate(LETTERS_ONLY).split()
    if b"dot" in words or BRACKETED.search(data) or not text.isascii() and not DISGUISED_SIGNS.isdisjoint(text):
        return True
    spelled = sum(map(SPELLED.__contains__, words))
    return spelled > 0 and spelled + len(data.translate(None, NOT_DIGITS)) >= FEWEST_DIGITS


def find_disguised(text: str, plain: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Identifiers that appear only once disguises are written out, as spans of the source text.

    Spans that lie within a plain one of their kind are not reported again;
    longer ones are, beside the plain one.
    """
    if not may_hide(text):
        return []
    written, new_at, starts, ends = uncover(text)
    if not new_at:
        return []

    def source(position: int) -> tuple[int, int]:
        """Start and end, in the source, of what became the sign at ``position``."""
        i = bisect_right(new_at, position) - 1
        if i < 0:
            return position, position + 1
        if position == new_at[i]:
            return starts[i], ends[i]
        return (at := ends[i] + position - new_at[i] - 1), at + 1

    found = []
    for start, kind, end in find_plain(written):
        first = bisect_right(new_at, start - 1)
        if first < len(new_at) and new_at[first] < end:
            span = source(start)[0], source(end - 1)[1]
            if not any(k == kind and s <= span[0] and span[1] <= e for s, k, e in plain):
                found.append((span[0], kind, span[1]))
    return found


def find_spans(text: str | None) -> list[dict]:
    """All personal data of a text as spans (kind, start, end, disguised), by start and then kind."""
    plain = find_plain(text or "")
    found = [(*p, False) for p in plain] + [(*d, True) for d in find_disguised(text or "", plain)]
    found.sort(key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return [{"kind": k, "start": s, "end": e, "disguised": d} for s, k, e, d in found]


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: whole texts, offsets in code points, ends exclusive.

    Null and empty texts have no spans; texts may be of any length; repeated rows
    come back as often as they came; an empty table gives no rows; other columns
    are ignored.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [find_spans(t) for t in batch["text"]]})

    return map_texts(docs, search, "spans array<struct<kind:string,start:int,end:int,disguised:boolean>>")


def mask(text: str | None) -> str | None:
    """``text`` with each piece of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, by the kind of the first.
    """
    if not text:
        return text
    parts, done = [], 0
    for span in find_spans(text):
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; rows and other columns stay as they are."""
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(mask, na_action="ignore")

    masked = F.pandas_udf(replace, "string")
    return docs.withColumn("text", masked(F.col("text").cast("string")))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plainly written, and all spans.

    ``base_sha256`` digests ``kind:start:end`` of the plain spans, joined by
    commas; ``spans`` lists all, the disguised ones too.
    """
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS]
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
