"""Quality rules for documents: fixed rules, and a likelihood ratio against trusted text.

Two multinomial models of hashed n-grams are counted: one over trusted
documents, one over the whole corpus.  The logarithm of the ratio of a text's
probabilities under the two, divided by its length, tells how much it is like
trusted text.  A short bad passage hardly moves that figure in a long text, so
it is also taken for every passage, and the lowest one counts.  A document is
kept if both figures reach limits that nearly all trusted documents reach.
The limits are taken from trusted documents that the model has not seen.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import let, words_of
from tessera.llm.frames import stored, without

_BUCKET_BITS = 18
#: N-grams added to each bucket of both models: rare ones say little.
_PRIOR = 3.0
#: Logarithms are kept in steps of 1/_STEPS; the character _ZERO stands for 0.
_STEPS, _ZERO = 12.0, 64
#: N-grams of a passage.
_PASSAGE = 3
#: One trusted document in so many measures the limits instead of shaping the model.
_HELD_OUT = 4
#: Share of trusted documents that may fall below each limit.
_LOST = {"log_ratio": 0.005, "lowest_passage": 0.025}
_SYMBOLS = "#*$%&|<>"
#: Ends of tokens: white space, and where a run of marks follows a letter or digit.
_TOKEN_ENDS = r"[\x20\x09-\x0D]+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\x20\x09-\x0D])"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of three that occur twice or more; windows are compared by 64-bit hashes."""
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def places(windows: Column) -> Column:
        """Places of the windows that have an equal one, which lies beside them once sorted."""
        like = lambda w, i: F.get(windows, i)["hash"].eqNullSafe(w["hash"])
        return F.transform(F.filter(windows, lambda w, i: like(w, i - 1) | like(w, i + 1)), lambda w: w["at"])

    def covered(every: Column) -> Column:
        windows = F.sort_array(F.transform(every, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda so_far, at: F.struct(at.alias("last"), (so_far["n"] + F.least(F.lit(3), at - so_far["last"])).alias("n"))
        found = F.aggregate(F.sort_array(let(windows, places)), start, step, lambda so_far: so_far["n"])
        return F.when(F.size(F.array_distinct(every)) < F.size(every), found).otherwise(F.lit(0).cast("long"))

    return let(hashes, covered)


def _counts(text: Column) -> Column:
    """The figures that the fixed rules use."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return let(words_of(text), figures)


def _grams(text: Column, n: int) -> Column:
    """Buckets of the runs of ``n`` tokens (words, and runs of marks) of a text, one for each token that ends one."""
    tokens = F.split(F.lower(text), _TOKEN_ENDS)
    bucket = lambda *run: F.shiftrightunsigned(F.xxhash64(*run), 64 - _BUCKET_BITS).cast("int")
    if n == 1:
        return F.transform(tokens, lambda t: bucket(t))
    return let(tokens, lambda every: F.transform(every, lambda t, i: bucket(*[F.get(every, i - back) for back in range(n - 1, 0, -1)], t)))


def _log_ratios(grams: DataFrame) -> str:
    """Log of each bucket's probability in the chosen rows of ``grams`` (grams, chosen) over that in all rows, one character a bucket.

    So the model is a quarter of a megabyte that travels with the plan, and an
    array function finds a bucket in it at once.
    """
    each = grams.select(F.explode("grams").alias("bucket"), "chosen")
    counts = stored(each.groupBy("bucket").agg(F.count("*").alias("every"), F.count_if("chosen").alias("target")), "n-gram-counts")
    every, target = counts.agg(F.sum("every"), F.sum("target")).first()
    expected = F.col("every") * ((target or 0) / (every or 1))
    ratio = F.log((F.col("target") + _PRIOR) / (expected + _PRIOR))
    level = F.greatest(F.lit(1), F.least(F.lit(127), F.round(ratio * _STEPS) + _ZERO)).cast("int")
    buckets = grams.sparkSession.range(1 << _BUCKET_BITS).join(counts, F.col("id") == F.col("bucket"), "left")
    levels = buckets.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce(level, F.lit(_ZERO)).alias("level")))).alias("all"))
    return levels.select(F.array_join(F.transform("all", lambda x: F.char(x["level"])), "")).first()[0]


def _likeness(grams: Column, ratios: str) -> Column:
    """log_ratio of the whole text and of its lowest passage, both per n-gram."""
    table = F.lit(ratios).cast("binary")
    level = lambda bucket: F.ascii(F.substring(table, bucket + 1, F.lit(1)).cast("string"))
    total = lambda some: F.aggregate(some, F.lit(0), lambda so_far, x: so_far + x)
    mean = lambda some: (total(some) / F.size(some) - _ZERO) / _STEPS

    def measured(levels: Column) -> Column:
        """The last passage takes up what is left, so that none is short unless the text is."""
        last = F.greatest(F.floor(F.size(levels) / _PASSAGE).cast("int") - 1, F.lit(0))
        length = lambda i: F.when(i < last, F.lit(_PASSAGE)).otherwise(F.lit(2 * _PASSAGE))
        lowest = F.array_min(F.transform(F.sequence(F.lit(0), last), lambda i: mean(F.slice(levels, i * _PASSAGE + 1, length(i)))))
        return F.struct(mean(levels).alias("log_ratio"), lowest.alias("lowest_passage"))

    return let(F.transform(grams, level), measured)


def judge(docs: DataFrame, is_trusted: str, n: int = 1) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its figures and whether it is kept.

    Fixed rules reject a text of fewer than 50 words, or one more than half of
    whose words stand in three-word windows that the text repeats (base_failed).
    Others are kept if their log_ratio and lowest_passage reach the limits.
    ``n`` is the length of the n-grams.  ``is_trusted`` is the SQL condition of
    the trusted rows; without any, the fixed rules alone decide.  A null text
    counts as empty.  Repeated rows get equal results.  Other columns than text
    are kept, but for those named like one added here.
    """
    docs = without(docs, [*_COUNTS, *_LOST, "base_failed", "kept", "_base", "_found", "_grams", "_trusted", "_held_out"])
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(_HELD_OUT)) == 0
    measured = docs.select(
        *others,
        F.coalesce(F.expr(is_trusted), F.lit(False)).alias("_trusted"),
        held_out.alias("_held_out"),
        _counts(text).alias("_base"),
        _grams(text, n).alias("_grams"),
    )
    measured = stored(measured, "measured-documents")
    ratios = _log_ratios(measured.select(F.col("_grams").alias("grams"), F.expr("_trusted and not _held_out").alias("chosen")))
    found = measured.select(*others, "_trusted", "_held_out", "_base", _likeness(F.col("_grams"), ratios).alias("_found"))
    found = stored(found, "judged-documents").select(*others, "_trusted", "_held_out", "_base.*", "_found.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    gauge = found.where("_trusted and _held_out and not base_failed")
    limits = gauge.agg(*[F.percentile(c, F.lit(share)).alias(c) for c, share in _LOST.items()]).first()
    kept = ~F.col("base_failed")
    for name in _LOST:
        if limits[name] is not None:
            kept = kept & (F.col(name) >= limits[name])
    return found.withColumn("kept", kept).drop("_trusted", "_held_out")
