"""Rule-based document filter: word statistics and robust multivariate outliers.

Every text gets plain counts first.  A text fails the base rules when it is
too short or when too many of its words stand in repeated eight-word windows.
The others are compared with their own kind: for each language and source a
minimum-covariance-determinant estimate (the centre and covariance of the most
concentrated part of the documents) gives a Mahalanobis distance, and texts far
outside are rejected.

Only DataFrame functions are used.  The counts are stored once, so the
estimation passes read a few numbers per document, and every estimate is an
aggregation that sums partially before it shuffles.

Defined results for odd rows: a null or empty text has no words and fails the
base rules; repeated rows are judged alike; null languages and sources form
groups of their own; groups with few documents use the estimate of the whole
table; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import SPACE, chi_square_quantile, stored, text_or_empty
from telemetra.operators.joins import lookup_join

#: Words in a window whose repetition counts.
WINDOW = 8
#: A text with fewer words fails.
MIN_WORDS = 20
#: A text with a larger percentage of words in repeated windows fails.
MAX_REPEAT_PERCENT = 30

#: Share of a group's documents that the covariance estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps after the start from medians.
STEPS = 2
#: Groups with fewer documents use the estimate over all documents.
MIN_GROUP = 200
#: Chance that a document of a normally distributed group is rejected.
TAIL = 1e-7

#: The transformed statistics and the smallest standard deviation assumed for
#: each, which keeps a statistic that hardly varies from rejecting on trifles.
FEATURES = {
    "f_symbols": 0.25,
    "f_capitals": 0.25,
    "f_length": 0.06,
    "f_lines": 0.30,
    "f_repeats": 0.60,
}
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def word_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without its text, plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals``."""
    text = text_or_empty(text_col)
    keep = [c for c in df.columns if c != text_col]
    step = df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    step = step.select(
        *[F.col(f"`{c}`") for c in keep],
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Joining each hash with the one 1, 2 and then 4 places on gives every window of eight words.
    for ahead in (1, 2, WINDOW // 2):
        step = step.withColumn("_hashes", F.expr(f"transform(_hashes, (h, i) -> xxhash64(h, get(_hashes, i + {ahead})))"))
    step = step.withColumn("_windows", F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))).drop("_hashes")
    return step.withColumn("n_repeat_words", _covered("_windows")).drop("_windows")


def _covered(windows: str) -> Column:
    """Words inside windows whose hash occurs twice or more: the union of their spans."""
    pairs = f"array_sort(transform({windows}, (h, i) -> struct(h, i)))"
    twins = f"""transform(array({pairs}), s -> array_sort(transform(
        filter(transform(s, (x, j) -> struct(x.i AS i, x.h <=> get(s, j - 1).h OR x.h <=> get(s, j + 1).h AS twin)), x -> x.twin),
        x -> x.i)))[0]"""
    spans = f"""aggregate(transform(array({twins}), p -> transform(p, (x, j) -> least({WINDOW}, coalesce(get(p, j + 1) - x, {WINDOW}))))[0],
        0L, (a, x) -> a + x)"""
    return F.expr(f"CASE WHEN size(array_distinct({windows})) < size({windows}) THEN {spans} ELSE 0L END")


def _features(stats: DataFrame) -> DataFrame:
    """Statistics turned into values that are close to normal among ordinary texts.

    Shares are taken over the words plus a constant, so a single odd word in a
    short text does not look like a habit.
    """
    words = F.col("n_words") + 20
    return stats.withColumns(
        {
            "f_symbols": F.log1p(20 * F.col("n_symbols") / words),
            "f_capitals": F.log1p(5 * F.col("n_capitals") / words),
            "f_length": F.log((F.col("word_chars") + 100) / words),
            "f_lines": F.log1p(20 * F.col("n_dup_lines") / words),
            "f_repeats": F.log1p(10 * F.col("n_repeat_words") / words),
        }
    )


def _distance(prefix: str = "") -> Column:
    """Squared Mahalanobis distance from the columns of one estimate, by forward substitution.

    The estimate holds the centre ``m_i`` and the lower Cholesky factor ``l_i_j``.
    """
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Centre and lower Cholesky factor of the covariance, one column per entry."""
    out = moments
    for i, j in _PAIRS:
        value = F.col(f"s_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        if i == j:
            value = F.sqrt(F.greatest(value, F.lit((0.5 * FEATURES[_NAMES[i]]) ** 2)))
        else:
            value = value / F.col(f"l_{j}_{j}")
        out = out.withColumn(f"l_{i}_{j}", value)
    return out.select(*keys, "rows", *[f"m_{i}" for i in range(len(_NAMES))], *[f"l_{i}_{j}" for i, j in _PAIRS])


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and covariance (plus the smallest variance of each statistic) by group."""
    means = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(_NAMES)]
    covariances = [
        (F.covar_pop(_NAMES[i], _NAMES[j]) + (FEATURES[_NAMES[i]] ** 2 if i == j else 0.0)).alias(f"s_{i}_{j}") for i, j in _PAIRS
    ]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *means, *covariances)


def robust_estimates(features: DataFrame, keys: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``keys``.

    The start is the diagonal estimate from medians and median absolute
    deviations.  Each concentration step keeps the ``CORE_SHARE`` of documents
    nearest to the current estimate and takes their mean and covariance, which
    never raises the determinant.
    """
    medians = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(_NAMES)]
    )
    spreads = lookup_join(features, stored(medians, "medians"), keys).groupBy(*keys).agg(
        F.first("rows").alias("rows"),
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(_NAMES))],
        *[
            F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5, 1000), F.lit(FEATURES[n])).alias(f"l_{i}_{i}")
            for i, n in enumerate(_NAMES)
        ],
    )
    estimate = stored(spreads.withColumns({f"l_{i}_{j}": F.lit(0.0) for i, j in _PAIRS if i != j}), "estimates")
    for _ in range(STEPS):
        near = lookup_join(features, estimate, keys).select(*keys, *_NAMES, _distance().alias("_d"))
        edges = stored(near.groupBy(*keys).agg(F.percentile_approx("_d", CORE_SHARE, 1000).alias("_edge")), "edges")
        core = lookup_join(near, edges, keys).filter(F.col("_d") <= F.col("_edge"))
        estimate = stored(_factored(_moments(core, keys), keys), "estimates")
    return estimate


def judge_quality(df: DataFrame, text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Word statistics and verdict of every row of ``df``.

    Returns the columns of ``df`` but the text, then ``n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_capitals`` (long), ``base_failed``,
    ``distance`` (squared Mahalanobis distance, null for texts that failed the
    base rules) and ``kept``.  Statistics replace input columns of the same name.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "base_failed", "distance", "kept"}
    # The given columns go by a number meanwhile, so that none has the name of a step's own column.
    given = {c: f"given_{i}" for i, c in enumerate(df.columns) if c not in made and c != text_col}
    group = F.concat_ws("\u0001", *[F.coalesce(F.col(f"`{g}`").cast("string"), F.lit("\u0002")) for g in groups])
    numbered = df.select(*[F.col(f"`{c}`").alias(n) for c, n in given.items()], group.alias("_group"), F.col(f"`{text_col}`").alias("text"))
    stats = stored(word_statistics(numbered, "text"), "word-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = _features(stats.withColumn("base_failed", failed))
    passed = rows.filter(~F.col("base_failed")).select(*_NAMES, F.explode(F.array("_group", F.lit("\u0003"))).alias("_group"))
    estimates = robust_estimates(passed, ["_group"])
    whole = estimates.filter(F.col("_group") == "\u0003").drop("_group")
    own = estimates.filter((F.col("_group") != "\u0003") & (F.col("rows") >= CORE_SHARE * MIN_GROUP))
    # The estimate over the whole table is one row; it serves the groups that are too small for their own.
    first = whole.first()
    values = first.asDict() if first else {}
    judged = lookup_join(rows, own, ["_group"], "left")
    for c in whole.columns:
        judged = judged.withColumn(c, F.coalesce(F.col(c), F.lit(values.get(c)).cast("double")))
    limit = chi_square_quantile(1 - TAIL, len(_NAMES))
    return judged.withColumn("distance", F.when(~F.col("base_failed"), _distance())).select(
        *[F.col(n).alias(c) for c, n in given.items()],
        *[c for c in stats.columns if c in made],
        "base_failed",
        "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("kept"),
    )
