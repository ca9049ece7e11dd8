"""Find credentials in texts: known forms, and strings too random to be words.

Everything is built from SQL functions; positions count code points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Known forms, in the order in which spans at the same place are listed: name, pattern,
#: length check. `{m}` stands for the whole match, `{g}` for the assigned value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_VALUE = 6


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings over one alphabet and the entropy that marks a secret."""

    name: str
    alphabet: str
    candidate: str      # Java pattern of a whole candidate; possessive, so found once
    min_bits: float     # bits per character within a window


#: A window of 20 random characters of base 64 has about 4.1 bits each, of letters 4.0, of base 32
#: 3.8, of base 16 3.4; words of a natural language stay near 3.3 even when they are as long. Words
#: written together can reach 3.9, so letters alone must also have two capitals in a row, which
#: names of joined words seldom have. Letters of one case can't be told from such words.
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdef", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}+(?![A-Za-z0-9+/_=-])", 3.0),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
                   r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}+", 3.8),
    CharacterClass("random_capitals", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                   r"(?<![A-Za-z0-9+/-])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[A-Z0-9]{20,}+(?![A-Za-z0-9+/_-])", 3.5),
    CharacterClass("random_letters", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
                   r"(?<![\p{L}\p{N}+/-])(?=[A-Z]*[a-z])(?=[A-Za-z]*[A-Z]{2})[A-Za-z]{20,}+(?![\p{L}\p{N}+/_-])", 3.8),
)
WINDOW = 20
#: Strings that look random but are public: documentation keys and runs of the alphabet, if their
#: high-entropy part says so, and whole candidates that are UUIDs.
ALLOWED = r"(?i)example|sample|placeholder|0123456789|abcdefghij"
UUID = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, found): each match begins where the
    pieces between the matches and the matches before it end."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,found:string>>").alias("all"))
    all_of = F.aggregate(steps, start, lambda acc, s: F.when(s["found"].isNull(), acc).otherwise(F.struct(
        (acc["at"] + s["gap"] + F.length(s["found"])).alias("at"),
        F.concat(acc["all"], F.array(F.struct((acc["at"] + s["gap"]).alias("start"), s["found"].alias("found")))).alias("all"))))["all"]
    return F.when(F.regexp_like(text, F.lit(pattern)), all_of).otherwise(F.array().cast("array<struct<start:int,found:string>>"))


def _hot_range(word: Column, kind: CharacterClass) -> Column:
    """First and last position (exclusive) covered by windows with at least `min_bits` bits a
    character, or nulls. The window slides by one character: its counts, and the sum of
    n*log2(n) over them, change only for the character that enters and the one that leaves."""
    log = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    weight = lambda n: F.element_at(log, n + 1)
    size = len(kind.alphabet)
    bump = lambda counts, at, by: F.transform(counts, lambda n, k: F.when(k + 1 == at, n + by).otherwise(n))
    start = F.struct(F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def enter(acc: Column, at: Column) -> Column:
        n = F.element_at(acc["counts"], at)
        return F.struct(bump(acc["counts"], at, 1).alias("counts"), (acc["sum"] + weight(n + 1) - weight(n)).alias("sum"),
                        acc["first"].alias("first"), acc["last"].alias("last"))

    def leave(acc: Column, at: Column) -> Column:
        n = F.element_at(acc["counts"], at)
        return F.struct(bump(acc["counts"], at, -1).alias("counts"), (acc["sum"] + weight(n - 1) - weight(n)).alias("sum"),
                        acc["first"].alias("first"), acc["last"].alias("last"))

    def judge(acc: Column, i: Column) -> Column:
        hot = (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - acc["sum"] / WINDOW >= kind.min_bits)
        return F.struct(acc["counts"].alias("counts"), acc["sum"].alias("sum"),
                        F.when(hot & acc["first"].isNull(), i - WINDOW).otherwise(acc["first"]).alias("first"),
                        F.when(hot, i).otherwise(acc["last"]).alias("last"))

    # Places in the alphabet are looked up once; beside each stands that of the character which leaves after it, 0 for none.
    places = F.transform(F.filter(F.split(word, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(kind.alphabet)))
    oldest = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW - 1), places), 1, F.length(word))
    steps = F.zip_with(places, oldest, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    # Each step is three events: a character enters, the window is judged, the oldest leaves.
    event = lambda what, value: F.struct(F.lit(what).alias("what"), value.cast("int").alias("value"))
    events = F.flatten(F.transform(steps, lambda s, i: F.array(event(0, s["new"]), event(1, i + 1), event(2, s["old"]))))
    ended = F.aggregate(events, start, lambda acc, e: F.when(e["what"] == 0, enter(acc, e["value"])).when(e["what"] == 1, judge(acc, e["value"]))
                        .when(e["value"] >= 1, leave(acc, e["value"])).otherwise(acc))
    return F.struct(ended["first"].alias("first"), ended["last"].alias("last"))


def _known_spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda m: _span(m["start"], m["start"] + F.length(m["found"]), rank, kind))


def _random_spans(text: Column, rank: int, kind: CharacterClass) -> Column:
    """The high-entropy part of every candidate that isn't on the allow-list."""
    suspects = F.filter(_matches(text, kind.candidate), lambda m: ~F.regexp_like(m["found"], F.lit(UUID)))
    fold = F.lower if kind.alphabet == kind.alphabet.lower() else lambda c: c
    ranges = F.transform(suspects, lambda m: F.struct(m["start"].alias("start"), m["found"].alias("found"), _hot_range(fold(m["found"]), kind).alias("hot")))
    part = lambda r: F.substr(r["found"], r["hot"]["first"] + 1, r["hot"]["last"] - r["hot"]["first"])
    return F.transform(F.filter(ranges, lambda r: r["hot"]["first"].isNotNull() & ~F.regexp_like(part(r), F.lit(ALLOWED))),
                       lambda r: _span(r["start"] + r["hot"]["first"], r["start"] + r["hot"]["last"], rank, kind.name))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in every whole text.

    docs: doc_id and text; other columns are ignored. Returns doc_id, `base` and `spans`:
    arrays of (start, rank, end, kind), sorted. `base` holds the known forms (`assign`: a
    keyword with a value of 6 characters or more, `access`: a cloud access key id, `hex`: 24
    or more hexadecimal digits); `spans` adds the high-entropy parts of candidate strings
    outside the allow-list. Repeated rows each get a row; null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = lambda found: F.length(F.regexp_replace(found, f"^{ASSIGN}", ""))
    assigned = F.filter(_matches(text, ASSIGN + VALUE), lambda m: value(m["found"]) >= MIN_VALUE)
    base = [("assign", assigned), ("access", _matches(text, ACCESS)), ("hex", _matches(text, HEX))]
    plain = [_known_spans(found, k, kind) for k, (kind, found) in enumerate(base)]
    added = [_random_spans(text, k, kind) for k, kind in enumerate(CLASSES, len(base))]
    return (docs.select("doc_id", F.sort_array(F.concat(*plain)).alias("base"), F.concat(*added).alias("added"))
            .select("doc_id", "base", F.sort_array(F.concat("base", "added")).alias("spans")))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined in order."""
    return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by known form, a hash of the known spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
