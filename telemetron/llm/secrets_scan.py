"""Find credentials in texts: known shapes, and strings that look random."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.expressions import let, running

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kinds of known shapes, in the order that breaks ties, with the pattern of a match.
ACCESS_KEY, HEX_RUN = r"AKIA[A-Z0-9]{14,}", r"[0-9a-f]{16,}"
#: A whole run of 20 or more token characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Character classes from narrow to wide: the pattern of a string in it, its characters and the least entropy in
#: bits per character of a random-looking window of 20 characters.  Strings without digits are mostly names made of
#: words, so they need more.
CLASSES = {
    "hex": ("[0-9A-Fa-f]+", "0123456789ABCDEFabcdef", 3.0),
    "letters": ("[A-Za-z+/_=-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 4.0),
    "alphanumeric": ("[0-9A-Za-z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 3.7),
    "base64": (".+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.8),
}
#: Strings that look random but are no secrets: UUIDs, plain numbers, and placeholders.
ALLOWED = (r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"[0-9/_=+-]+", r"(?i).*(example|placeholder|xxxx).*")
#: A folder with such a name says nothing about the rest of the string.
HARMLESS_FOLDER = r"(?i)(?<![A-Za-z0-9])(?:examples?|placeholders?|x{4,})/"


def matches(text: Column, pattern: str) -> Column:
    """Start, text and end of every match, in code points; ``pattern`` never matches an empty string.

    Splitting by the pattern gives the texts between the matches, so their
    lengths add up to the positions.
    """
    def placed(found: Column, between: Column) -> Column:
        steps = F.zip_with(found, between, lambda m, gap: F.coalesce(F.length(m), F.lit(0)) + F.length(gap))
        return let(running(steps, lambda at, step: at + step), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), m.alias("match"), F.get(ends, i).alias("end"))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: placed(found, F.split(text, pattern)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,match:string,end:int>>"))


def _span(start: Column, kind: int, end: Column, match: Column | None = None) -> Column:
    more = [] if match is None else [match.alias("match")]
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), *more)


def _outside(spans: Column, known: Column) -> Column:
    """Those of ``spans``, all of kind 3, that no span of ``known`` covers.

    Both are sorted together, so the furthest end of the known spans so far
    tells whether one of them covers the next.
    """
    def uncovered(both: Column) -> Column:
        ends = F.transform(both, lambda s: F.when(s["kind"] < 3, s["end"]).otherwise(0))
        return let(running(ends, lambda a, b: F.greatest(a, b)), lambda reach: F.filter(
            both, lambda s, i: (s["kind"] == 3) & (F.get(reach, i) < s["end"])))

    same = F.transform(known, lambda k: F.struct(k["start"], k["kind"], k["end"], F.lit(None).cast("string").alias("match")))
    return F.when(F.size(spans) > 0, let(F.array_sort(F.concat(same, spans)), uncovered)).otherwise(spans)


def random_part(string: Column, alphabet: str, least: float, window: int = 20) -> Column:
    """Start and end of the part of ``string`` whose windows have at least ``least`` bits of entropy; null if none.

    The window slides by one character.  The counts of its characters and the
    sum of ``n * log2(n)`` over them are updated for the two characters that
    change, so each step costs the same however wide the window is.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(s: Column, i: Column, chars: Column) -> Column:
        enters = F.instr(F.lit(alphabet), F.get(chars, i)) - 1
        leaves = F.when(i >= window, F.instr(F.lit(alphabet), F.get(chars, i - window)) - 1).otherwise(-1)

        def moved(x: Column) -> Column:
            more, less = F.get(s["counts"], x["enters"]), F.get(s["counts"], x["leaves"])
            change = F.when(x["enters"] == x["leaves"], 0.0).otherwise(
                weight(more + 1) - weight(more) + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0)))
            counts = F.transform(s["counts"], lambda n, at: n + (at == x["enters"]).cast("int")
                                 - (at == x["leaves"]).cast("int"))
            return let(s["sum"] + change, lambda total: let(
                (i >= window - 1) & (F.log2(F.lit(float(window))) - total / window >= least), lambda random: F.struct(
                    counts.alias("counts"), total.alias("sum"),
                    F.coalesce(s["start"], F.when(random, i - window + 1)).alias("start"),
                    F.when(random, i + 1).otherwise(s["end"]).alias("end"))))

        return let(F.struct(enters.alias("enters"), leaves.alias("leaves")), moved)

    empty = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))
    return let(F.split(string, ""), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.length(string) - 1), empty, lambda s, i: slide(s, i, chars),
        lambda s: F.when(s["start"].isNotNull(), F.struct(s["start"].alias("start"), s["end"].alias("end")))))


def scan(docs: DataFrame, carry: Sequence[str] = ("doc_id",), allowed: Sequence[str] = ALLOWED,
         classes: Mapping[str, tuple[str, str, float]] = CLASSES) -> DataFrame:
    """Spans of likely secrets in every document.

    ``docs`` needs ``text``; ``carry`` names the input columns to return.  The
    array ``known`` holds spans of known shapes: ``assign`` (a password, token
    or key followed by a value of 12 or more characters), ``access`` (access
    key ids) and ``hex`` (16 or more hex digits).  ``random`` holds parts of
    other strings whose sliding-window entropy is high for their character
    class.  Strings that match one of the ``allowed`` patterns as a whole, and
    parts inside a known span, are left out of ``random``.  A folder named
    "example" or the like does not make the rest of its path harmless.

    A span is ``start``, ``kind`` and ``end`` (exclusive), in code points, and
    arrays are sorted by start, then kind: 0 assign, 1 access, 2 hex, 3 random.
    Null texts count as empty; repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def spans(pattern: str, kind: int, kept: Callable[[Column], Column] | None = None) -> Column:
        found = matches(text, pattern)
        return F.transform(F.filter(found, kept) if kept else found, lambda m: _span(m["start"], kind, m["end"]))

    known = F.array_sort(F.concat(
        spans(ASSIGNED, 0, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNED, 2)) >= 12),
        spans(ACCESS_KEY, 1), spans(HEX_RUN, 2)))
    part = None
    for pattern, alphabet, least in reversed(classes.values()):
        narrow = lambda m, own=(pattern, alphabet, least), wider=part: F.when(
            m["match"].rlike(f"^{own[0]}$"), random_part(m["match"], own[1], own[2])).otherwise(
            wider(m) if wider else F.lit(None))
        part = narrow
    harmless = "^(" + "|".join(f"(?:{p})" for p in allowed) + ")$"
    strange = F.transform(F.filter(matches(text, CANDIDATE), lambda m: ~F.regexp_replace(
        m["match"], HARMLESS_FOLDER, "").rlike(harmless)), lambda m: _span(m["start"], 3, m["end"], m["match"]))

    def random(known: Column) -> Column:
        parts = F.transform(_outside(strange, known), lambda m: let(part(m), lambda p: _span(
            m["start"] + p["start"], 3, m["start"] + p["end"], m["match"])))
        left = let(F.filter(parts, lambda p: p["start"].isNotNull()), lambda parts: _outside(parts, known))
        return F.transform(left, lambda p: _span(p["start"], 3, p["end"]))

    both = let(known, lambda known: F.struct(known.alias("known"), random(known).alias("random")))
    return docs.select(F.struct(*carry).alias("doc"), both.alias("found")).select("doc.*", "found.*")
