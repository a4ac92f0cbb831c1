"""Quality filter: text statistics and a learned list of rejection rules.

The rules are learned from labelled documents by sequential covering: grow a
conjunction of thresholds that covers low-quality documents, prune it on rows it
has not seen, keep it if it stays precise, and go on with what it does not cover.
Statistics and rules are plain column expressions, so the whole corpus is judged
inside Spark; only a bounded sample of labelled statistics reaches the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table, without_ids
from vibrascope.session import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Texts of more words keep the whole hash of each window.
LONG_TEXT_WORDS = 1 << 16

# Rules are fitted on at most this many labelled documents, chosen by hash.
LABELLED_ROWS = 40_000
THRESHOLDS = 40
MOST_CONDITIONS = 3
MIN_PRECISION = 0.95
MIN_COVERED = 10

STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
}


def _with_repeated_windows(texts: DataFrame) -> DataFrame:
    """Add ``starts``: the places, in order, of all three-word windows of ``words`` found at least twice.

    One sort brings equal windows together. Each window's hash is shifted left and its
    place put into the free bits, so plain numbers are sorted. That would leave a long
    text too few bits of the hash; it sorts pairs of whole hash and place.
    """
    window = "xxhash64(w, get(words, i + 1), get(words, i + 2))"
    is_long, n_windows = F.col("n_words") > LONG_TEXT_WORDS, "1, greatest(n_words - 2, 0)"
    keys = F.sort_array(F.expr(f"slice(transform(words, (w, i) -> shiftleft({window}, bits) + i), {n_windows})"))
    pairs = F.sort_array(F.expr(f"slice(transform(words, (w, i) -> struct({window} as hash, i as place)), {n_windows})"))
    sorted_ = texts.withColumn("bits", F.length(F.bin("n_words"))).withColumn("keys", F.when(~is_long, keys)).withColumn(
        "pairs", F.when(is_long, pairs))
    short = F.expr("""transform(filter(keys, (k, i) -> shiftright(k, bits) = shiftright(get(keys, i + 1), bits)
        or shiftright(k, bits) = shiftright(get(keys, i - 1), bits)), k -> int(k & (shiftleft(1L, bits) - 1)))""")
    long_ = F.expr("""transform(filter(pairs, (p, i) -> p.hash = get(pairs, i + 1).hash or p.hash = get(pairs, i - 1).hash),
        p -> p.place)""")
    return sorted_.withColumn("starts", F.sort_array(F.when(is_long, long_).otherwise(short)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space. Returns doc_id and,
    as long: n_words; word_chars, characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line; and
    n_repeat_words, words in three-word windows that occur at least twice. A null
    or empty text has zero of each.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("trimmed", F.btrim("text", F.lit(SPACE))).withColumn(
        "words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[ \x09-\x0D]+")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = words.select(
        "doc_id", "words", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"), lines.alias("lines"))
    # Each window adds the words up to the next one.
    covered = F.expr("""aggregate(transform(starts, (s, i) -> least(3, coalesce(get(starts, i + 1) - s, 3))),
        0L, (total, covered) -> total + covered)""")
    return _with_repeated_windows(counted).select(
        "doc_id", *(F.col(name).cast("long").alias(name) for name in ("n_words", "word_chars", "n_symbols")),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _bits(rows: list[bool]) -> int:
    """A row set as one integer, so that sets are combined and counted by machine word."""
    return int("".join("1" if row else "0" for row in reversed(rows)) or "0", 2)


def _condition_rows(rows: list[dict]) -> dict[Condition, int]:
    """The rows that meet each candidate condition."""
    found = {}
    for name in STATISTICS:
        values = [row[name] for row in rows]
        order = sorted(set(values))
        cuts = sorted({order[k * (len(order) - 1) // THRESHOLDS] for k in range(THRESHOLDS)})
        place = [bisect_left(cuts, value) for value in values]
        for k, cut in enumerate(cuts):
            below = _bits([p <= k for p in place])
            found[Condition(name, False, cut)] = below
            found[Condition(name, True, cut)] = below ^ ((1 << len(rows)) - 1)
    return found


def learn_rules(rows: list[dict], min_precision: float = MIN_PRECISION) -> list[Rule]:
    """Ordered rules that reject documents, from rows with STATISTICS and ``good``.

    Two of three rows grow the rules, the others prune and test them. Returns no
    rule where none is precise enough.
    """
    if not rows:
        return []
    conditions = _condition_rows(rows)
    grow = _bits([i % 3 > 0 for i in range(len(rows))])
    test = grow ^ ((1 << len(rows)) - 1)
    bad = _bits([not row["good"] for row in rows])
    left = (1 << len(rows)) - 1
    rules: list[Rule] = []

    def precision(rule: Rule, among: int) -> tuple[float, int]:
        for condition in rule:
            among &= conditions[condition]
        hits = (among & bad).bit_count()
        return (hits + 1) / (among.bit_count() + 2), hits

    while True:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS and precision(rule, left & grow)[0] < 0.999:
            # Precision weighted by the share of bad rows that stay covered.
            def worth(condition: Condition) -> float:
                p, hits = precision((*rule, condition), left & grow)
                return (p ** 4) * hits if hits >= MIN_COVERED else 0.0

            best = max(conditions, key=worth)
            if worth(best) == 0.0 or precision((*rule, best), left & grow)[0] <= precision(rule, left & grow)[0]:
                break
            rule = (*rule, best)
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1:] for i in range(len(rule))), key=lambda r: precision(r, left & test)[0])
            if precision(shorter, left & test)[0] < precision(rule, left & test)[0]:
                break
            rule = shorter
        if not rule or precision(rule, left & test)[0] < min_precision * (1 - 1 / MIN_COVERED) or precision(
                rule, left)[0] < min_precision or precision(rule, left)[1] < MIN_COVERED:
            return rules
        rules.append(rule)
        covered = left
        for condition in rule:
            covered &= conditions[condition]
        left &= ~covered


def rejected_by(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a document, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met &= condition.column()
        verdict = F.when(met, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored). Returns
    the columns of ``text_statistics`` and base_failed (too few words, or mostly
    repeated ones), rejected_by (the learned rule that rejects it) and kept. Without
    labels only the base rules hold. Documents that repeat a doc_id are judged each
    by its own text.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    statistics = materialize(text_statistics(docs).withColumn("base_failed", failed))
    known = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = statistics.where("not base_failed").join(known, "doc_id").withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id"), 2))
    labelled = labelled.select("place", "good", *(F.expr(value).alias(name) for name, value in STATISTICS.items()))
    # Only rows below this hash can be among the first, so each partition sorts a few of its own.
    share = min(1.0, 1.2 * labelled_rows / max(1, labelled.count()) + 0.001)
    sample = labelled.where(F.col("place") <= int(share * 2**62)).orderBy("place", *STATISTICS, "good").limit(labelled_rows)
    rules = learn_rules([row.asDict() for row in sample.drop("place").collect()])
    return statistics.withColumn("rejected_by", F.when(~F.col("base_failed"), rejected_by(rules))).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps. Rows that repeat a doc_id go
    together if one of them is rejected; rows without a doc_id stay."""
    rejected = judge_quality(docs, labels).where("not kept and doc_id is not null").select("doc_id").distinct()
    return without_ids(docs, materialize(rejected), "doc_id")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every row of ``documents``, learned from ``labels``."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
