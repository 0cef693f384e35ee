"""Quality filtering by weak supervision: rules vote, and their accuracies are learnt without labels.

Each rule looks at one signal of a text and votes good, votes bad or abstains.
Expectation-maximisation over the counts of all vote patterns estimates how
often each rule is right about good and about bad documents; a document is
kept if the resulting probability of being good is at least one half. Only
the pattern counts, at most three to the power of the number of rules, reach
the driver. Everything else is DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.tables import read
from plumeline.sources.tables import materialize

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
#: Each signal is a share; up to the first bound the rule votes good, from the second on bad.
RULES = {
    "symbols_per_word": (0.05, 0.30),
    "letterless_words": (0.10, 0.30),
    "capital_words": (0.15, 0.50),
    "marks_per_word": (0.03, 0.25),
    "repeated_words": (0.20, 0.45),
    "repeated_lines": (0.10, 0.40),
    "long_words": (0.60, 0.72),
}
#: Pseudo-votes that hold estimates away from 0 and 1, and the accuracies they stand for: a rule
#: is seldom wrong about good documents, but sees only some kinds of bad ones.
PRIOR_VOTES, RIGHT_ON_GOOD, RIGHT_ON_BAD = 20.0, 0.99, 0.4
ROUNDS = 50
#: Digits of a word count, in binary, up to which a window's hash and position share a long.
SHARED_BITS = 17


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part, whole)


def _is_capital(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def _is_letterless(word: Column) -> Column:
    """Holds no letter of any script. Most words with letters change with their case, which is quicker to see."""
    return (word == F.upper(word)) & (word == F.lower(word)) & ~word.rlike(r"\p{L}")


def quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the word counts and shares that the rules judge.

    A null text has no words, so all its counts are 0 and its shares null. All
    other columns stay, except any that bear a signal's name.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *RULES]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    split = docs.select(
        *kept, text.alias("_text"),
        F.filter(F.split(text, f"{_SPACE}+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("_lines"))
    hashed = split.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    # A window's hash shares a long with its position, so sorting brings equal windows together.
    # In longer texts too little of the hash would be left, so there both are kept whole.
    bits = F.length(F.bin("n_words"))
    starts = "slice(_hashes, 1, greatest(size(_hashes) - 2, 0))"
    window = "xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2))"
    windows = hashed.select("*", bits.alias("_bits")).select(
        "*",
        F.when(F.col("_bits") <= SHARED_BITS, F.expr(
            f"sort_array(transform({starts}, (h, i) -> shiftleft({window}, _bits) + i))")).alias("_sorted"),
        F.when(F.col("_bits") > SHARED_BITS, F.expr(
            f"sort_array(transform({starts}, (h, i) -> struct({window} AS hash, i AS at)))")).alias("_pairs"))
    repeats = windows.withColumn("_repeats", F.expr("""
        sort_array(coalesce(
            transform(
                filter(_sorted, (w, i) ->
                    coalesce(shiftright(w, _bits) = shiftright(get(_sorted, i - 1), _bits), false)
                    OR coalesce(shiftright(w, _bits) = shiftright(get(_sorted, i + 1), _bits), false)),
                w -> w & (shiftleft(1L, _bits) - 1)),
            transform(
                filter(_pairs, (w, i) ->
                    coalesce(w.hash = get(_pairs, i - 1).hash, false) OR coalesce(w.hash = get(_pairs, i + 1).hash, false)),
                w -> cast(w.at AS bigint))))"""))
    counted = repeats.select(
        *kept, "n_words", "_text", "_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _without("_text", _SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.expr("""aggregate(_repeats, named_struct('words', 0L, 'end', 0L), (s, p) ->
            named_struct('words', s.words + p + 3 - greatest(s.end, p), 'end', p + 3), s -> s.words)
            """).alias("n_repeat_words"))
    return counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _share(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        _share(F.size(F.filter("_words", _is_letterless)), F.col("n_words")).alias("letterless_words"),
        _share(F.size(F.filter("_words", _is_capital)), F.col("n_words")).alias("capital_words"),
        _share(_without("_text", "!?"), F.col("n_words")).alias("marks_per_word"),
        _share(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_words"),
        _share(F.col("n_dup_lines"), F.col("_n_lines")).alias("repeated_lines"),
        _share(F.size(F.filter("_words", lambda w: F.length(w) > 4)), F.col("n_words")).alias("long_words"))


@dataclass(frozen=True)
class RuleWeights:
    """Log odds of being good: before any vote, and what each rule's good and bad votes add."""

    start: float
    good: dict[str, float]
    bad: dict[str, float]

    def probability(self) -> Column:
        """The probability that a row with the signals of :func:`quality_signals` is good."""
        odds = F.lit(self.start)
        for rule in RULES:
            odds += F.when(_vote(rule), self.good[rule]).when(~_vote(rule), self.bad[rule]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _vote(rule: str) -> Column:
    """True for good, false for bad, null for an abstention."""
    good, bad = RULES[rule]
    return F.when(F.col(rule) <= good, True).when(F.col(rule) >= bad, False)


def fit_weights(signals: DataFrame) -> RuleWeights:
    """Estimate the rules' accuracies from how their votes agree over all rows.

    An empty table gives the prior accuracies.
    """
    votes = signals.select(*[_vote(rule).alias(rule) for rule in RULES])
    return weigh_patterns([(tuple(r[:-1]), r[-1]) for r in votes.groupBy(*RULES).count().collect()])


def weigh_patterns(patterns: list[tuple[tuple[bool | None, ...], int]]) -> RuleWeights:
    """Expectation-maximisation over vote patterns and how many documents show each."""
    # One kind of junk trips one or two rules, so the first guess is that any bad vote is right.
    good = [0.1 if False in votes else 0.9 for votes, _ in patterns]
    for _ in range(ROUNDS):
        total = sum(n for _, n in patterns)
        prior = (sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) + PRIOR_VOTES / 2) / (total + PRIOR_VOTES)
        weights_good, weights_bad = {}, {}
        for i, rule in enumerate(RULES):
            cast = [(g, n, votes[i]) for g, (votes, n) in zip(good, patterns, strict=True) if votes[i] is not None]
            on_good = (sum(g * n for g, n, v in cast if v) + PRIOR_VOTES * RIGHT_ON_GOOD) / (
                sum(g * n for g, n, _ in cast) + PRIOR_VOTES)
            on_bad = (sum((1 - g) * n for g, n, v in cast if not v) + PRIOR_VOTES * RIGHT_ON_BAD) / (
                sum((1 - g) * n for g, n, _ in cast) + PRIOR_VOTES)
            weights_good[rule] = math.log(on_good / (1 - on_bad))
            weights_bad[rule] = math.log((1 - on_good) / on_bad)
        weights = RuleWeights(math.log(prior / (1 - prior)), weights_good, weights_bad)
        good = [1 / (1 + math.exp(-weights.start - sum(
            0 if v is None else weights_good[rule] if v else weights_bad[rule]
            for rule, v in zip(RULES, votes, strict=True)))) for votes, _ in patterns]
    return weights


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and are more likely good than bad."""
    signals = materialize(quality_signals(docs), "quality-signals")
    good = fit_weights(signals).probability() >= 0.5
    return signals.where(~base_failed() & good).select(*[f"`{c}`" for c in docs.columns])


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, its probability of being good and the verdict."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    signals = materialize(quality_signals(docs).drop("text"), "quality-signals")
    judged = signals.withColumn("good", fit_weights(signals).probability())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & (F.col("good") >= 0.5)).alias("kept"), "good")
