"""Quality rules and robust outlier rejection, in DataFrame operations only.

Every document gets fixed rules and a vector of transformed text statistics. For each language and
source, the minimum-covariance-determinant estimate finds the centre and covariance of the
tightest half of the documents, which outliers cannot pull; documents far from it, by Mahalanobis
distance, are rejected. Groups that are too small or too mixed to say what is ordinary are judged
by their language, or by the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
RUN = 5
#: Transformed statistics and the least spread that each is given, so that documents of a very
#: uniform source aren't rejected for differences that mean nothing.
STATISTICS = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.08),
    "symbol_share": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.04),
    "repeat_share": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
    "line_share": ("sqrt(n_dup_lines / greatest(n_words, 1))", 0.08),
}
#: Half of a group is the subset that withstands the most outliers.
SUBSET = 0.5
STEPS = 3
#: Documents that a group needs for an estimate of its own, and the least share of documents like
#: the wider group's at which a group that mostly differs from it counts as mixed.
LEAST_DOCS = 40
MIXED_SHARE = 0.05
#: Squared distance beyond which a document is rejected: the 0.999 quantile of chi-square for four
#: statistics. Then the factor that makes the covariance of the tightest half of a four-dimensional
#: normal sample estimate the whole.
CUTOFF = 18.467
CONSISTENCY = 2.109


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use.

    n_repeat_words counts the words in windows of five words that occur twice or more in the
    text. Only texts with such a window go through the sort that finds their words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counted = base.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > RUN, F.transform(
            F.sequence(F.lit(1), F.size("words") - RUN + 1), lambda i: F.xxhash64(F.slice("words", i, RUN))))
        .otherwise(F.array().cast("array<long>")).alias("runs"))
    ranked = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    marked = counted.withColumn("ranked", F.when(F.size("runs") > F.size(F.array_distinct("runs")), ranked))
    return marked.select(*[c for c in counted.columns if c != "runs"], F.expr(f"""
        CASE WHEN ranked IS NULL THEN 0L ELSE
        aggregate(
            array_sort(flatten(zip_with(slice(ranked, 1, size(ranked) - 1), slice(ranked, 2, size(ranked) - 1),
                (a, b) -> if(a.run = b.run, array(a.at, b.at), array())))),
            named_struct('words', 0L, 'upto', -1),
            (found, at) -> named_struct(
                'words', found.words + greatest(0, at + {RUN} - greatest(found.upto, at)), 'upto', at + {RUN}),
            found -> found.words) END""").alias("n_repeat_words"))


def cholesky(covariance: dict[tuple[int, int], Column], size: int) -> dict[tuple[int, int], Column]:
    """Lower triangle L with L L' = covariance, as columns."""
    low: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = covariance[i, j]
            for k in range(j):
                rest = rest - low[i, k] * low[j, k]
            low[i, j] = F.sqrt(rest) if i == j else rest / low[j, j]
    return low


def squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance of the named statistics from centre ``m`` under the triangle ``l``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * solved[k]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def estimates(rows: DataFrame, keys: list[str], floors: list[float], consistency: float = CONSISTENCY) -> DataFrame:
    """Centre m, triangle l of the covariance and log determinant for each group of rows."""
    names = list(STATISTICS)
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = rows.groupBy(*keys).agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.coalesce(F.covar_pop(names[i], names[j]), F.lit(0.0)).alias(f"c{i}{j}") for i, j in pairs])
    floor = {(i, i): floors[i] ** 2 for i in range(size)}
    low = cholesky({(i, j): consistency * F.col(f"c{i}{j}") + floor.get((i, j), 0.0) for i, j in pairs}, size)
    return sums.select(*keys, *[f"m{i}" for i in range(size)], *[low[i, j].alias(f"l{i}{j}") for i, j in pairs],
                       sum((F.log(low[i, i]) for i in range(1, size)), F.log(low[0, 0])).alias("determinant"))


def robust_estimates(rows: DataFrame, cutoff: float) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance for each lang and source.

    Starts from two subsets, those nearest the medians and those nearest the means, and repeats:
    estimate from the subset, then take the nearest ``SUBSET`` of the group. That never raises
    the determinant; the start with the lower one wins. A last estimate from all documents within
    the cutoff takes in the ordinary ones outside the subset. Quantiles are mergeable sketches.
    """
    names, keys = list(STATISTICS), ["lang", "source", "start"]
    floors = [floor for _, floor in STATISTICS.values()]
    middle = stored(rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(n, F.lit(0.5), F.lit(1000)).alias(f"median{i}") for i, n in enumerate(names)],
        *[F.avg(n).alias(f"mean{i}") for i, n in enumerate(names)]), "middles")
    both = rows.join(middle, ["lang", "source"])
    spread = lambda kind: sum((((F.col(n) - F.col(f"{kind}{i}")) / floors[i]) ** 2 for i, n in enumerate(names)),
                              F.lit(0.0))
    placed = both.select("lang", "source", *names, F.posexplode(F.array(spread("median"), spread("mean")))
                         .alias("start", "distance"))
    for _ in range(STEPS):
        limit = stored(placed.groupBy(*keys).agg(
            F.percentile_approx("distance", F.lit(SUBSET), F.lit(1000)).alias("limit")), "limits")
        found = stored(estimates(placed.join(limit, keys).where("distance <= limit"), keys, floors), "estimates")
        placed = (rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1)))).join(found, keys)
                  .select(*keys, *names, squared_distance(names).alias("distance")))
    best = found.groupBy("lang", "source").agg(F.min(F.struct("determinant", "start")).getField("start").alias("start"))
    best = stored(found.join(best, keys).drop("start", "determinant"), "estimates")
    ordinary = rows.join(best, ["lang", "source"]).where(squared_distance(names) <= cutoff)
    return stored(estimates(ordinary.select("lang", "source", *names), ["lang", "source"], floors, 1.0)
                  .drop("determinant"), "estimates")


def own_or_wider(rows: DataFrame, own: DataFrame, wider: DataFrame, keys: list[str], shared: list[str],
                 cutoff: float) -> DataFrame:
    """The estimate that judges each group of rows by ``keys``: its own, or that of its wider group.

    The wider one, found by the ``shared`` keys, stands in for groups of fewer than ``LEAST_DOCS``
    documents and for mixed ones: less than half of the documents are ordinary in the wider group,
    but too many for a group that is simply of another kind.
    """
    values = [c for c in wider.columns if c not in ("lang", "source")]
    wider = wider.select(*shared, *values)
    beside = lambda df: df.join(wider, shared) if shared else df.crossJoin(wider)
    usual = beside(rows).groupBy(*keys).agg(
        F.count("*").alias("docs"),
        F.avg((squared_distance(list(STATISTICS)) <= cutoff).cast("int")).alias("usual"))
    alone = F.expr(f"docs >= {LEAST_DOCS} and (usual >= 0.5 or usual < {MIXED_SHARE})")
    own = own.select(*keys, F.struct(*values).alias("own"))
    return stored(beside(usual.join(own, keys)).select(
        *keys, *[F.when(alone, F.col(f"own.{v}")).otherwise(F.col(v)).alias(v) for v in values]), "estimates")


def group_estimates(rows: DataFrame, cutoff: float) -> DataFrame:
    """Centre and covariance by which the documents of each lang and source are judged."""
    every = F.lit("")
    # Real keys are never empty here, so the empty text can stand for all languages or sources.
    levels = F.array(F.struct(every.alias("lang"), every.alias("source")), F.struct("lang", every.alias("source")),
                     F.struct("lang", "source"))
    found = robust_estimates(
        rows.select(F.explode(levels).alias("level"), *STATISTICS).select("level.*", *STATISTICS), cutoff)
    languages = own_or_wider(rows, found.where("lang <> '' and source = ''"), found.where("lang = ''"), ["lang"], [],
                             cutoff)
    return own_or_wider(rows, found.where("source <> ''"), languages, ["lang", "source"], ["lang"], cutoff)


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Rules and outlier verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance (squared Mahalanobis, null if base_failed) and kept. base_failed: fewer than 10
    words, or more than a fifth of them in repeated five-word windows; such documents take no
    part in the estimates. Null texts have no words; null lang and source are groups of their
    own. Repeated rows are judged alike; extra columns are ignored; an empty table gives an
    empty result.
    """
    counted = stored(text_statistics(docs).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "text-statistics")
    # Groups get a text for null, so that plain joins find them.
    grouped = counted.select(
        "*", *[F.expr(formula).alias(name) for name, (formula, _) in STATISTICS.items()])
    for key in ("lang", "source"):
        grouped = grouped.withColumn(key, F.coalesce(F.concat(F.lit("="), key), F.lit("null")))
    found = group_estimates(grouped.where("not base_failed"), cutoff)
    distance = F.when(~F.col("base_failed"), squared_distance(list(STATISTICS)))
    return (grouped.join(found, ["lang", "source"], "left").withColumn("distance", distance)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "distance", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept")))
