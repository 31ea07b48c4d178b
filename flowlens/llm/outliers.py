"""Quality rules and robust multivariate outliers of text statistics.

Every text gets counts of words, symbols, repeated lines and repeated phrases. Fixed rules reject the
hopeless ones. For the others, the counts are transformed to four roughly symmetric measures, and a
minimum covariance determinant estimate describes what is usual for each language and source: from
robust starts, mean and covariance are fitted again and again to the closest three quarters of the
texts, and the start that ends in the smallest determinant counts. A text is rejected if its
Mahalanobis distance from that estimate is beyond the cutoff.

Only DataFrame functions run; a group's texts are never gathered, as each step is one map-side
combined aggregation of moments.

Defined cases: a null text has no words; null languages and sources are groups like any other;
sources with few texts are judged with the other small sources of their language, and where these are
few as well, by what is usual in the whole table, so that junk in a rare language is no standard for
itself; a measure that hardly varies has a least spread, so that equal texts are no outliers; repeated rows are counted each; an empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import WORD, let, stored
from flowlens.operators.common import broadcast_if_small

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
MEASURES = 4
LEAST_SPREAD = (0.25, 0.05, 0.1, 0.1)  # standard deviations of the measures, at least
CORE = 0.75  # share of a group's texts that the estimate describes
STEPS = 4
LEAST_GROUP = 200
WHOLE = 0  # the group of all texts
CHI2_MEDIAN = 3.357  # of four degrees of freedom
CUTOFF = 120.0  # squared distance; generous, as text lengths have long tails


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text."""

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - 3)
        return F.sort_array(F.transform(at, lambda i: F.struct(F.xxhash64(h[i], h[i + 1], h[i + 2]).alias("h"), i.alias("i"))))

    def again(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next window's start, three at most.
        return F.aggregate(
            F.transform(starts, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    hashed = lambda w: let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: let(windows(h), lambda s: let(again(s), covered)))
    return F.when(F.size(words) >= 3, hashed(words)).otherwise(0).cast("long")


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` added."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda signs: F.length(F.translate(text, signs, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
    )
    out = df.withColumns(
        {
            "_c": counted,
            "word_chars": without(WHITE).cast("long"),
            "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    out = out.withColumns({"n_words": F.col("_c.n_words"), "n_repeat_words": F.col("_c.n_repeat_words")}).drop("_c")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def measures() -> dict[str, Column]:
    """Length, word length, symbols and repetition, transformed to roughly symmetric scales."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "x0": F.log(words),
        "x1": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "x2": F.log1p(10 * F.col("n_symbols") / words),
        "x3": F.sqrt(F.col("n_repeat_words") / words) + F.log1p(F.col("n_dup_lines")) / 4,
    }


def _factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_ij`` of each group's covariance ``c_ij`` and its log determinant."""
    for i in range(MEASURES):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2 / 4))) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    return groups.withColumn("det", sum(F.log(F.col(f"l{i}{i}")) for i in range(MEASURES)))


def _with_distance(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each text with every estimate of its group: ``d`` is the squared Mahalanobis distance."""
    wanted = ["g", "start", "scale", *(f"m{i}" for i in range(MEASURES)), *(f"l{i}{j}" for i in range(MEASURES) for j in range(i + 1))]
    rows = texts.join(broadcast_if_small(groups.select(*wanted)), "g")
    for i in range(MEASURES):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("d", sum(F.col(f"y{i}") ** 2 for i in range(MEASURES)))


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance per group and start; every measure keeps its least spread."""
    pairs = [(i, j) for i in range(MEASURES) for j in range(i + 1)]
    least = lambda i, j: LEAST_SPREAD[i] ** 2 if i == j else 0.0
    return rows.groupBy("g", "start").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(MEASURES)),
        *((F.covar_pop(f"x{i}", f"x{j}") + least(i, j)).alias(f"c{i}{j}") for i, j in pairs),
    )


def robust_estimates(texts: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each group ``g`` over the measures ``x0`` to ``x3``."""
    middle = texts.groupBy("g").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(MEASURES)))
    spread = lambda i: ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35) ** 2 + LEAST_SPREAD[i] ** 2
    apart = middle.select(
        "g",
        F.lit(0).alias("start"),
        *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(MEASURES)),
        *((spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(MEASURES) for j in range(i + 1)),
    )
    # Starts: the quartiles of each measure by itself, and the plain moments of the whole group.
    groups = apart.unionByName(_moments(texts.withColumn("start", F.lit(1))))
    for _ in range(STEPS):
        groups = stored(_factor(groups).withColumn("scale", F.lit(1.0)), "estimates")
        rows = _with_distance(texts, groups)
        bound = rows.groupBy("g", "start").agg(F.percentile_approx("d", CORE, 1000).alias("bound"))
        groups = _moments(rows.join(broadcast_if_small(bound), ["g", "start"]).where("d <= bound"))
    groups = stored(_factor(groups).withColumn("scale", F.lit(1.0)), "estimates")
    best = groups.groupBy("g").agg(F.min_by("start", F.struct("det", "start")).alias("start"))
    groups = groups.join(best, ["g", "start"])
    # The core is tighter than the whole: stretch it until the median distance is the usual one.
    half = _with_distance(texts, groups).groupBy("g").agg(F.percentile_approx("d", 0.5, 1000).alias("half"))
    return groups.drop("scale").join(half.select("g", F.greatest(F.lit(1.0), F.col("half") / CHI2_MEDIAN).alias("scale")), "g")


def judge_quality(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    cutoff: float = CUTOFF,
) -> DataFrame:
    """``id``, the counts, ``base_failed``, ``kept`` and ``distance`` (squared; null if the rules failed)."""
    rows = df.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).cast("string").alias("text"))
    texts = stored(text_statistics(rows).drop("text").withColumns(measures()), "text-statistics")
    sound = texts.where("not base_failed")
    sizes = stored(sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    # A source by itself, else the small sources of its language together, else the whole table.
    own = F.col("n") >= LEAST_GROUP
    rest = F.sum(F.when(~own, F.col("n"))).over(Window.partitionBy("lang"))
    group = F.when(own, F.to_json(F.struct("lang", F.struct("source")))).when(rest >= LEAST_GROUP, F.to_json(F.struct("lang")))
    groups = sizes.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), F.when(group.isNotNull(), F.xxhash64(group)).otherwise(WHOLE).alias("g"))
    same = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    sound = sound.join(broadcast_if_small(groups), same)
    members = sound.where(F.col("g") != WHOLE).unionByName(sound.withColumn("g", F.lit(WHOLE)))
    judged = _with_distance(sound, stored(robust_estimates(members), "estimates")).withColumn("distance", F.col("d") / F.col("scale"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = texts.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    both = judged.select("id", *counts, "distance").union(failed.select("id", *counts, "distance"))
    return both.select(F.col("id").alias(id_col), *counts, F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"), "distance")
