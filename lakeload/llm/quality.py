"""Reject documents whose text statistics are outliers among those of their language and source.

Every document gets a vector of four statistics. For each source of a language, and for each language,
mean and covariance are estimated robustly by concentration steps towards the minimum covariance determinant:
keep the three quarters of documents nearest to the current estimate, estimate again from them, repeat.
A source is judged by its own estimate and its language's, weighed by how many documents it has, and
never by another language. Documents far from that (Mahalanobis distance) are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.stored import small, stored, table

SPACE = r" \x09-\x0D"
MIN_WORDS = 50
#: Share of documents, in percent of their words, that repeated three-word windows may cover.
MAX_REPEATED = 50
#: Log mean word length, log share of symbols, share of repeated lines, share of repeated words.
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Documents kept by a concentration step, and what makes up for leaving out the others: for four
#: normal variables, 0.75 over the chi-square probability (6 degrees) of that quantile (4 degrees).
CORE, CORRECTION = 0.75, 1.49
STEPS = 3
#: Squared distance that one clean document in 10,000 exceeds (chi-square, 4 degrees). It is wider where a
#: language has few documents, by about as much as Hotelling's distribution for that number.
CUTOFF, FEW = 23.51, 20
#: A source with this many documents counts as much as its language.
PRIOR = 100
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` beside id, lang and source.

    Words are runs of characters other than ASCII white space; a null text has none. ``n_lines``
    counts lines with a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the
    words covered by three-word windows that occur more than once in the text.
    """
    body = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    rows = docs.select(F.col(id_col), *(F.col(c).cast("string").alias(c) for c in ("lang", "source")), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, f"[{SPACE}]+")).alias("words"),
                       F.filter(F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"))
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3)))
    n = F.size("words")
    counted = rows.select(
        id_col, "lang", "source", n.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), window)).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    return counted.select("*", _repeated_words("windows").alias("n_repeat_words")).drop("windows")


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, though ``body`` uses it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: str) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Hashes are sorted with their place in the low bits, so that equal ones become neighbours.
    """
    low = F.expr(f"shiftleft(1L, CAST(ceil(log2(size({windows}) + 1)) AS INT)) - 1")
    place = lambda x, mask: x.bitwiseAND(mask).cast("int")

    def places(s: Column) -> Column:
        mask, ordered = s["mask"], s["ordered"]
        same = lambda x, y: (x.bitwiseOR(mask) == y.bitwiseOR(mask)) & (F.get(windows, place(x, mask)) == F.get(windows, place(y, mask)))
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False))
                         | F.coalesce(same(x, F.get(ordered, i - 1)), F.lit(False)))
        return F.array_sort(F.transform(twice, lambda x: x.bitwiseAND(mask)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def in_order(mask: Column) -> Column:
        tagged = F.transform(windows, lambda x, i: x.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
        return F.struct(mask.alias("mask"), F.sort_array(tagged).alias("ordered"))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _bound(_bound(_bound(low, in_order), places), covered))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the covariance's Cholesky factor."""
    solved = []
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"mean_{x}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"root_{i}_{j}") * y
        solved.append(rest / F.col(f"root_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _units() -> list[Column]:
    """What the least change does to each statistic in a text of typical length: a word of twice the
    usual length, a symbol, a repeated line, a phrase of three words that occurs three times. No spread is
    taken to be less, so that a group of equal texts does not reject all others."""
    one = 1 / F.greatest(F.col("typical_words"), F.lit(1))
    return [F.log1p(one), F.log1p(one), 1 / F.greatest(F.col("typical_lines"), F.lit(1)), 9 * one]


def _with_root(found: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariances ``cov_i_j``."""
    units = _units()
    for i, j in _PAIRS:
        entry = F.col(f"cov_{i}_{j}")
        for k in range(j):
            entry = entry - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        found = found.withColumn(f"root_{i}_{j}", F.greatest(F.sqrt(F.greatest(entry, F.lit(0.0))), units[i]) if i == j else entry / F.col(f"root_{j}_{j}"))
    return found


def _typical() -> list[Column]:
    return [F.max(c).alias(c) for c in ("typical_words", "typical_lines")]


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the core of each group of ``peers``, with the number of its documents.

    The first estimate is made of medians and quartiles, without correlation."""
    quartiles = rows.groupBy("peers").agg(*_typical(), F.count("*").alias("documents"), *(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in FEATURES))
    spread = [(F.col(x)[2] - F.col(x)[0]) / 1.349 for x in FEATURES]
    estimate = stored(_with_root(quartiles.select(
        "peers", "documents", "typical_words", "typical_lines", *(F.col(x)[1].alias(f"mean_{x}") for x in FEATURES),
        *((spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}") for i, j in _PAIRS))), "quality-estimates")
    sizes = estimate.select("peers", "documents")
    for _ in range(STEPS):
        near = rows.join(small(estimate.drop("typical_words", "typical_lines")), "peers").select(*rows.columns, _distance().alias("distance"))
        reach = stored(near.groupBy("peers").agg(F.percentile_approx("distance", CORE).alias("reach")), "quality-reach")
        core = near.join(small(reach), "peers").where("distance <= reach").groupBy("peers").agg(
            *_typical(), *(F.avg(x).alias(f"mean_{x}") for x in FEATURES),
            *((F.covar_pop(FEATURES[i], FEATURES[j]) * CORRECTION).alias(f"cov_{i}_{j}") for i, j in _PAIRS))
        estimate = stored(_with_root(core.join(sizes, "peers")), "quality-estimates")
    return estimate


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """For each source the mixture of its own estimate and its language's, by its number of documents."""
    parts = [f"mean_{x}" for x in FEATURES] + [f"cov_{i}_{j}" for i, j in _PAIRS] + ["documents"]
    own = estimates.select(F.col("peers").alias("group"), *(F.col(c).alias(f"own_{c}") for c in parts))
    all_ = estimates.select(F.col("peers").alias("language"), "typical_words", "typical_lines", *parts)
    both = groups.join(all_, "language").join(own, "group", "left")
    count = F.coalesce("own_documents", F.lit(0))
    share = count / (count + PRIOR)
    apart = [F.coalesce(F.col(f"own_mean_{x}") - F.col(f"mean_{x}"), F.lit(0.0)) for x in FEATURES]

    def mixed(name: str) -> Column:
        return F.col(name) + share * F.coalesce(F.col(f"own_{name}") - F.col(name), F.lit(0.0))

    return _with_root(both.select(
        "group", "typical_words", "typical_lines", (CUTOFF * F.exp(FEW / F.col("documents"))).alias("cutoff"), *(mixed(f"mean_{x}").alias(f"mean_{x}") for x in FEATURES),
        *((mixed(f"cov_{i}_{j}") + share * (1 - share) * apart[i] * apart[j]).alias(f"cov_{i}_{j}") for i, j in _PAIRS)))


def statistic_vectors(stats: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``group``, ``language`` and the four features to ``text_statistics``.

    Short texts vary more by chance: below the typical length of their language, their deviations shrink with the
    square root of the length. Documents without a language have their source in place of one."""
    group = F.to_json(F.struct("lang", "source"))
    rows = stored(stats.select(
        "*", ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias("base_failed"),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))).alias("length"),
        group.alias("group"), F.when(F.col("lang").isNull(), group).otherwise(F.concat(F.lit("all "), F.to_json(F.struct("lang")))).alias("language")), "quality-statistics")
    typical = stored(rows.where("NOT base_failed").groupBy("language").agg(
        *(F.percentile_approx(c, 0.5).alias(f"typical_{n}") for n, c in (("words", "n_words"), ("lines", "n_lines"), ("length", "length")))), "quality-typical")
    words = F.greatest(F.col("n_words"), F.lit(1))
    sure = F.least(F.lit(1.0), F.sqrt(words / F.col("typical_words")))
    return rows.join(small(typical), "language", "left").select(
        *rows.columns, "typical_words", "typical_lines", (sure * (F.col("length") - F.col("typical_length"))).alias("word_length"),
        (sure * F.log1p(F.col("n_symbols") / words)).alias("symbols"), (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("repeated_lines"),
        (sure * F.col("n_repeat_words") / words).alias("repeated_words"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every row with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` documents have too few words or too many repeated ones; they are rejected and
    left out of the estimates. Null languages and sources are values like any other, but documents
    without a language are only held against their own source. ``distance`` is null where all
    documents of a language fail. Rows with equal or null ids are judged one by one. A missing text
    fails for its lack of words.
    """
    rows = statistic_vectors(text_statistics(docs, id_col, text_col))
    sound = rows.where("NOT base_failed").select(F.explode(F.array_distinct(F.array("group", "language"))).alias("peers"), *FEATURES, "typical_words", "typical_lines")
    groups = rows.select("group", "language").distinct()
    blended = stored(_blended(groups, robust_estimates(sound)), "quality-estimates").drop("typical_words", "typical_lines")
    judged = rows.join(small(blended), "group", "left").withColumn("distance", _distance())
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= F.col("cutoff"), F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(table(spark, tables_dir, "documents"))
