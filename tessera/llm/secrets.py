"""Secrets in texts: known shapes by pattern, unknown keys by tests of randomness.

A key looks random in the alphabet it is written in; names, paths and numbers
do not.  Each long string without spaces gets an alphabet by the characters it
has, and three tests of the hypothesis that it is random there: chi-squared for
equal use of the alphabet, the number of runs in its lower and upper half, and
the correlation of neighbours.  Most names that hold digits are too short to
fail these, so a fourth test looks at how vowels, consonants, capitals and digits
follow each other.  A string of one case that only changes between digits and
letters more often than by chance stays a key.

Short strings have little to show in a test, so strings of similar length are
judged together: within each class of length the false discovery rate of "not
random" is held by the Benjamini-Hochberg rule, and what is not found out as
ordinary counts as a key.

Everything is built from column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import in_blocks, let, running
from tessera.llm.frames import without

#: Known shapes in order of precedence: pattern, and the least length of the group that counts.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that may be keys of an unknown shape.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from the narrowest: characters a string must have and may have, and the alphabet in code order.
_ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", _UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", _DIGITS + _LOWER),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", _DIGITS + _UPPER),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$", _UPPER + _LOWER + _DIGITS + "+/"),
]


class Sounds(NamedTuple):
    """Kinds of characters: which kind each letter is, their shares of a random string, and in names how often each follows each."""

    letters: str
    kinds: str
    shares: list[float]
    in_names: list[list[float]]


def _sounds(letters: str, kind: Callable[[str], int], in_names: list[list[float]]) -> Sounds:
    kinds = "".join(str(kind(c)) for c in letters)
    return Sounds(letters, kinds, [kinds.count(str(k)) / len(kinds) for k in range(len(in_names))], in_names)


#: Strings of one case: digits, vowels, consonants.
_ONE_CASE = _sounds(
    _DIGITS + _LOWER, lambda c: 0 if c in _DIGITS else 1 if c in "aeiou" else 2, [[0.65, 0.10, 0.25], [0.05, 0.20, 0.75], [0.05, 0.45, 0.50]]
)
#: Strings of both cases: digits, small vowels, small consonants, capitals, marks.
_BOTH_CASES = _sounds(
    _DIGITS + _LOWER + _UPPER + "+/",
    lambda c: 0 if c in _DIGITS else 1 if c in "aeiou" else 2 if c in _LOWER else 3 if c in _UPPER else 4,
    [
        [0.50, 0.05, 0.12, 0.20, 0.13],
        [0.03, 0.12, 0.72, 0.07, 0.06],
        [0.03, 0.42, 0.42, 0.07, 0.06],
        [0.03, 0.42, 0.38, 0.15, 0.02],
        [0.15, 0.15, 0.35, 0.33, 0.02],
    ],
)
#: Classes of length by their first length, and the width of the bins in which test results are counted.
_LENGTHS = (20, 32, 48, 96)
_BIN = 0.05
_MAX_BIN = 400

_OWN = ["_text", "_found"]


def _spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost and not overlapping, with their places in code points."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def placed(every: Column) -> Column:
        before = running(every, F.lit(0), lambda at, p: at + F.length(p["gap"]) + F.length(p["hit"]))

        def span(pair: Column, start: Column) -> Column:
            return F.struct(start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("text"))

        return let(before, lambda at: F.transform(every, lambda p, i: span(p, F.get(at, i) + F.length(p["gap"]))))

    found = let(F.filter(pairs, lambda p: p["hit"].isNotNull()), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("text"))), 1, 0))


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    long_enough = lambda span: F.length(F.regexp_extract(span["text"], pattern, group)) >= least
    return F.filter(_spans(text, pattern), long_enough)


def _alphabet(text: Column) -> Column:
    """The narrowest alphabet that a string may be written in; null if it has the characters of none."""
    alphabet = F.lit(None).cast("string")
    for pattern, letters in reversed(_ENCODINGS):
        alphabet = F.when(text.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return alphabet


def _likeness_to_names(text: Column, sounds: Sounds) -> Column:
    """How much more a string sounds like a name than random ones do, in standard deviations."""
    shares, names, kinds = sounds.shares, sounds.in_names, range(len(sounds.shares))
    score = [[math.log(p / q) for p, q in zip(row, shares)] for row in names]
    mean = sum(shares[a] * shares[b] * score[a][b] for a in kinds for b in kinds)
    score = [[x - mean for x in row] for row in score]
    # Pairs that share a character vary together.
    variance = sum(
        shares[a] * shares[b] * shares[c] * (score[a][b] ** 2 + 2 * score[a][b] * score[b][c])
        for a in kinds for b in kinds for c in kinds
    )
    sound = F.transform(F.split(F.translate(text, sounds.letters, sounds.kinds), ""), lambda c: c.cast("int"))
    pairs = F.arrays_zip(F.slice(sound, 1, F.size(sound) - 1).alias("a"), F.slice(sound, 2, F.size(sound)).alias("b"))
    scores = F.array(*[F.lit(x) for row in score for x in row])
    total = F.aggregate(pairs, F.lit(0.0), lambda so_far, p: so_far + F.get(scores, p["a"] * len(shares) + p["b"]))
    return total / F.sqrt(variance * (F.length(text) - 1))


def _departure(span: Column) -> Column:
    """How far a string is from random in its alphabet, in standard deviations: the largest of its tests."""
    text = span["text"]
    alphabet = _alphabet(text)
    size = F.length(alphabet).cast("double")
    plain = F.translate(text, "-_", "+/")
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1)
    n = F.length(text).cast("double")
    add = lambda total, x: total + x

    squares = F.transform(F.array_distinct(codes), lambda k: F.pow(F.size(F.filter(codes, lambda c: c == k)), F.lit(2)))
    chi = size / n * F.aggregate(squares, F.lit(0.0), add) - n
    spread = 2 / (9 * (size - 1))
    uniformity = (F.pow(chi / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] < size / 2) != (p["b"] < size / 2)))
    runs = ((n - 1) / 2 - turns) / F.sqrt((n - 1) / 4)

    middle = (size - 1) / 2
    products = F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))
    serial = F.aggregate(products, F.lit(0.0), add) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    either_way = F.greatest(uniformity, F.abs(runs), F.abs(serial))
    one_case = F.greatest(uniformity, runs, serial, _likeness_to_names(F.lower(text), _ONE_CASE))
    both_cases = F.greatest(either_way, _likeness_to_names(plain, _BOTH_CASES))
    return F.when(size == len(_ONE_CASE.letters), one_case).when(size == len(_BOTH_CASES.letters), both_cases).otherwise(either_way)


def _length_class(span: Column) -> Column:
    return sum((F.when(F.length(span["text"]) >= n, 1).otherwise(0) for n in _LENGTHS[1:]), F.lit(0))


def _labelled(order: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
    )


def _apart(base: Column, spans: Column) -> Column:
    """The ``spans`` that overlap none of ``base``, found by going through both in order."""
    order = len(PATTERNS)
    both = F.concat(
        F.transform(base, lambda b: F.struct(b["start"].alias("start"), b["order"].alias("order"), b["end"].alias("end"), F.lit("").alias("text"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), s["text"].alias("text"))),
    )

    def free(every: Column) -> Column:
        reach = running(every, F.lit(0), lambda so_far, s: F.when(s["order"] < order, F.greatest(so_far, s["end"])).otherwise(so_far))
        # Spans don't overlap each other, so only the next string may begin within one.
        met = lambda s, after: F.coalesce((after["order"] < order) & (after["start"] < s["end"]), F.lit(False))
        return let(reach, lambda r: F.filter(every, lambda s, i: (s["order"] == order) & (F.get(r, i) <= s["start"]) & ~met(s, F.get(every, i + 1))))

    return F.when(F.size(spans) > 0, let(F.sort_array(both), free)).otherwise(F.slice(both, 1, 0))


def _examined(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_found``: its known secrets (base), and the tested strings apart from them (keys)."""
    text = F.coalesce("text", F.lit(""))
    known = [F.transform(_known(text, kind), _labelled(i, kind)) for i, kind in enumerate(PATTERNS)]
    result = lambda s: F.least(F.greatest(F.floor(_departure(s) / _BIN), F.lit(0)), F.lit(_MAX_BIN)).cast("int")
    tested = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        _length_class(s).alias("length"),
        F.when(_alphabet(s["text"]).isNotNull(), result(s)).alias("bin"),
    )
    keys = lambda base: F.filter(F.transform(let(_spans(text, _CANDIDATE), lambda spans: _apart(base, spans)), tested), lambda t: t["bin"].isNotNull())
    return docs.withColumn("_found", let(F.sort_array(F.concat(*known)), lambda base: F.struct(base.alias("base"), keys(base).alias("keys"))))


def _ordinary_from(counts: Mapping[int, int], rate: float) -> int:
    """First bin from which strings count as not random, by the Benjamini-Hochberg rule over one class of length."""
    total, beyond, first = sum(counts.values()), 0, _MAX_BIN + 1
    for b in sorted(counts, reverse=True):
        beyond += counts[b]
        # Each of four tests may be the largest, two of them to both sides.
        chance = min(1.0, 3 * math.erfc(b * _BIN / math.sqrt(2)))
        if chance <= rate * beyond / total:
            first = b
    return first


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """``docs`` with its secrets: ``secrets`` is an array of (start, order, end, kind), sorted.

    Places are in code points, the end exclusive.  Kinds: ``assign`` (a value
    given to a password, secret, token or key), ``access`` (an access key id),
    ``hex`` (a long hexadecimal string) and ``random``, a string found to be a
    key by the tests of randomness where no other kind overlaps it.  A null or
    empty text has none.  Texts are scanned twice: once to count test results
    over all documents, which sets the limits, and once for the result.
    """
    examined = _examined(without(docs, ["secrets", *_OWN]))
    results = examined.select(F.explode("_found.keys").alias("key")).groupBy("key.length", "key.bin").count().collect()
    by_length: dict[int, dict[int, int]] = {}
    for r in results:
        by_length.setdefault(r["length"], {})[r["bin"]] = r["count"]
    limits = F.array(*[F.lit(_ordinary_from(by_length.get(i, {}), rate)) for i in range(len(_LENGTHS))])
    is_key = lambda t: t["bin"] < F.element_at(limits, t["length"] + 1)
    random = _labelled(len(PATTERNS), "random")
    all_ = lambda found: F.sort_array(F.concat(found["base"], F.transform(F.filter(found["keys"], is_key), random)))
    return examined.withColumn("secrets", let(F.col("_found"), all_)).drop("_found")


def described(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    each = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(secrets, each), ",")


def redact(docs: DataFrame, mark: str = "[secret]", rate: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets by one mark.

    A column ``n_chars`` is set to the new length where the text changed.
    """
    found = find_secrets(docs, rate)
    text = F.col("text")

    def kept(every: Column) -> Column:
        """The stretches between secrets, up to the end of the text; secrets that overlap leave none."""
        reach = running(every, F.lit(0), lambda so_far, s: F.greatest(so_far, s["end"]))
        gap = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
        gaps = lambda r: F.concat(
            F.filter(F.transform(every, lambda s, i: gap(F.get(r, i), s["start"])), lambda g: g["start"] <= g["end"]),
            F.array(gap(F.get(r, F.size(every)), F.length(text))),
        )
        return let(reach, gaps)

    def pieces(block: Column) -> Column:
        """Texts of some stretches, cut from the part of the text that they lie in."""
        first = F.get(block, F.lit(0))["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return let(part, lambda p: F.transform(block, lambda g: F.substring(p, g["start"] - first + 1, g["end"] - g["start"])))

    blocks = F.filter(in_blocks(let(F.col("secrets"), kept)), lambda b: F.size(b) > 0)
    changed = F.size("secrets") > 0
    joined = F.array_join(F.flatten(F.transform(blocks, pieces)), mark)
    clean = found.withColumn("text", F.when(changed, joined).otherwise(text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)
