"""Turn conversation records of many layouts into one chat format with a loss mask."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layouts: the text fields of a record as nested paths, and the turns they make.  "each" takes a turn from
# every element of a list, "turns" one from each named field; fields joined by + form one text.
LAYOUTS = [
    {"turns": [("role", "text")]},
    {"turns": [("role", "content")]},
    {"each": "messages", "turns": [("role", "content")]},
    {"each": "messages", "turns": [("role", "text")]},
    {"each": "conversations", "turns": [("from", "value")]},
    {"turns": [("=user", "prompt"), ("=assistant", "completion")]},
    {"turns": [("=user", "prompt"), ("=assistant", "response")]},
    {"turns": [("=user", "question"), ("=assistant", "answer")]},
    {"turns": [("=user", "instruction"), ("=assistant", "output")]},
    {"turns": [("=user", "instruction+input"), ("=assistant", "output")]},
    {"turns": [("=system", "system"), ("=user", "prompt"), ("=assistant", "response")]},
    {"turns": [("=system", "system"), ("=user", "instruction+input"), ("=assistant", "output")]},
]
# Names for the speakers in records that have a "from".
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}
TRAINED_ROLE = "assistant"

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Strings that chat templates use as controls; in a text they get a backslash after their first sign, and
# ones that already have backslashes there get one more, so that taking one away restores every text.
CONTROLS = re.compile(r"([<\[])(\\*)(?=\|(?:im_start|im_end|im_sep|endoftext|system|user|assistant|end|eot_id"
                      r"|start_header_id|end_header_id|begin_of_text)\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)")
ESCAPED = re.compile(CONTROLS.pattern.replace(r"(\\*)", r"(\\*)\\"))


def fields_of(layout: dict) -> list[str]:
    """The nested paths a layout reads."""
    prefix = f"{layout['each']}[]." if "each" in layout else ""
    names = [n for role, text in layout["turns"] for n in [role, *text.split("+")] if not n.startswith("=")]
    return [prefix + n for n in names]


KNOWN_FIELDS = {path for layout in LAYOUTS for path in fields_of(layout)}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(fields_of(layout)): layout for layout in LAYOUTS}


def paths_of(value, prefix: str = "") -> Iterator[str]:
    """Nested field paths of a record; the elements of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from paths_of(inner, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list):
        for inner in value:
            yield from paths_of(inner, f"{prefix}[]")
    else:
        yield prefix


def layout_of(paths: set[str]) -> dict | None:
    """The layout with exactly these fields, or else the one that reads most of them and misses none of its own."""
    known = BY_FINGERPRINT.get(fingerprint(KNOWN_FIELDS & paths))
    return known or max((x for x in LAYOUTS if paths.issuperset(fields_of(x))), key=lambda x: len(fields_of(x)), default=None)


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) turns of a JSON record, or None if no layout has its fields.

    Fields that no layout reads, such as ids and sources, do not count.  Null
    roles and texts are empty; an empty ``input`` adds nothing to its
    instruction.  A record nested too deeply to read, or with a list or an object
    where its layout has a text, is of no layout.
    """
    try:
        value = json.loads(record or "null")
        layout = layout_of(set(paths_of(value)))
    except (ValueError, RecursionError):
        return None
    if layout is None:
        return None
    turns = []
    for part in value[layout["each"]] if "each" in layout else [value]:
        names_read = [n for role, names in layout["turns"] for n in (role, *names.split("+"))]
        if not isinstance(part, dict) or any(isinstance(part.get(n), (list, dict)) for n in names_read):
            return None
        for role, names in layout["turns"]:
            speaker = role[1:] if role.startswith("=") else str(part.get(role) or "")
            first, *rest = [str(part.get(n) or "") for n in names.split("+")]
            turns.append((SPEAKERS.get(speaker, speaker) if role == "from" else speaker, "\n\n".join([first, *filter(None, rest)])))
    return turns


def escape(text: str) -> str:
    """``text`` with control strings made harmless; ``unescape`` restores it exactly."""
    return CONTROLS.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the chat format, and where its text starts and ends there."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    start = len(START) + len(name) + len(BREAK)
    body = escape(text)
    return f"{START}{name}{BREAK}{body}{END}", start, start + len(body)


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and text that ``format_turn`` was given."""
    name, body = formatted[len(START):-len(END)].split(BREAK, 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(body)


def format_records(records: DataFrame) -> DataFrame:
    """Format JSON conversation records; a conversation's text is its pieces in order.

    ``records`` has conv_id, turn (place of the record in its conversation) and
    record (JSON).  One row per turn: conv_id, turn, piece (place within the
    record), formatted, loss_start and loss_end (the part of ``formatted`` to
    train on, in code points; equal for turns that are not the assistant's).
    A record of an unknown layout gives one row with a null ``formatted``;
    repeated rows are formatted once each.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turn, record in zip(batch["conv_id"], batch["turn"], batch["record"]):
                turns = canonical_turns(record)
                if turns is None:
                    rows.append((conv_id, turn, 0, None, 0, 0))
                for i, (role, text) in enumerate(turns or []):
                    formatted, start, end = format_turn(role, text)
                    rows.append((conv_id, turn, i, formatted, start, end if role == TRAINED_ROLE else start))
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "piece", "formatted", "loss_start", "loss_end"])

    return records.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "record").mapInPandas(
        convert, "conv_id bigint, turn bigint, piece int, formatted string, loss_start int, loss_end int")


def read_back(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, parsed from its text.

    One row per conversation: conv_id, n_turns, turns_sha256 (of role, newline,
    text, newline per turn), loss_chars and loss_sha256 (the unescaped text under
    the loss mask), formatted_chars, unknown_records.  Turns are taken in order
    (ties by their text) and digested one at a time, so even a very long
    conversation is never held in memory.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            columns = (batch[c] for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, text, start, end in zip(*columns):
                if now is None or now["conv_id"] != conv_id:
                    done.append(now)
                    now = {"conv_id": conv_id, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                           "loss": hashlib.sha256(), "formatted_chars": 0, "unknown_records": 0}
                if text is None:
                    now["unknown_records"] += 1
                    continue
                role, said = parse_turn(text)
                trained = unescape(text[start:end])
                now["turns"].update(f"{role}\n{said}\n".encode())
                now["loss"].update(trained.encode())
                now["n_turns"] += 1
                now["loss_chars"] += len(trained)
                now["formatted_chars"] += len(text)
            yield finished(done)
        yield finished([now])

    def finished(rows: list) -> pd.DataFrame:
        return pd.DataFrame([(r["conv_id"], r["n_turns"], r["turns"].hexdigest(), r["loss_chars"],
                              r["loss"].hexdigest(), r["formatted_chars"], r["unknown_records"])
                             for r in rows if r], columns=[c.split()[0] for c in schema.split(", ")])

    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint, unknown_records bigint")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(digest, schema)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text, and summarise what was written."""
    record = F.to_json(F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")),
                       {"ignoreNullFields": "false"})
    return read_back(format_records(turns.select("conv_id", "turn", record.alias("record"))))
