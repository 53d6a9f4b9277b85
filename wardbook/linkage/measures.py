"""Build a crosswalk of measures across releases, used to fix reports after a layout change.

Measures are grouped into chains with at most one measure per release, and every pair within a chain is
linked. Links are therefore one-to-one and transitive by construction, and cannot conflict.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns, log_bucket, stable_round
from wardbook.functions.cells import slug
from wardbook.functions.labels import look_up
from wardbook.jobs.publishing import publish_tables
from wardbook.operators.bitsets import (
    bit_mask,
    with_dense_index,
    explode_set_bits,
    word_offset,
)
from wardbook.operators.columns import create_empty_df, union_all
from wardbook.operators.correlation import compute_pairwise_moments
from wardbook.operators.dedupe import keep_first
from wardbook.operators.joins import attach, lookup_join
from wardbook.plans.catalog import is_secondary_metric, measures_of
from wardbook.plans.star import DerivedStarSchema
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.session import run_concurrently
from wardbook.sources.archive import MEASURE_TOPICS, Archive
from wardbook.sources.downloads import Downloads, fact_precedence
from wardbook.sources.extracts import Extracts
from wardbook.sources.layouts import ARCHIVE, CURRENT_YEAR, OUTCOMES
from wardbook.storage.scratch import materialize

CROSSWALK = "measure_crosswalk"
# Oldest first, which matches their lexicographic order.
RELEASES = (str(OUTCOMES.year), str(ARCHIVE.year), str(CURRENT_YEAR), "downloads")

# Canonical terms in measure names, grouped by facet, each with its synonyms and the publisher's codes.
GLOSSARY = {
    "condition": {
        "AMI": ("HEART_ATTACK",),
        "CAUTI": ("HAI_2",),
        "CDI": (),
        "CLABSI": ("HAI_1",),
        "COPD": (),
        "HF": ("HEART_FAILURE",),
        "JOINT": ("HIP", "KNEE"),
        "MRSA": ("HAI_5",),
        "PNEUMONIA": ("PN", "PNEU"),
        "SSI": (),
        "STROKE": ("STK",),
    },
    "outcome": {
        "MORTALITY": ("MORT", "DEATH", "DEATHS"),
        "READMISSION": ("READM", "READMISSIONS"),
    },
    "unit": {"DAYS": (), "NUMBER": ("CASES",), "RATE": ("RATES",), "RATIO": ("SIR",)},
}

# Number of shared hospitals at which shrinkage halves the concordance.
HALF_CONFIDENCE_HOSPITALS = 15

_MIN_HOSPITALS = 3
_TRIM_FRACTION = 0.005


def _with_release(df: DataFrame, release: Column, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with ``release`` and a ``variable`` key that sorts by release, then by measure."""
    return df.select(
        F.concat_ws(" ", release, "measure_id").alias("variable"),
        release.alias("release"),
        *columns,
    )


def _extract_terms() -> Column:
    """Tokenize a measure's code and name into distinct terms, normalizing synonyms and dropping numbers."""
    code = F.regexp_replace("measure_id", r"\A(?:.+?__|[A-Z]+[0-9]{4}_)", "")
    text = slug(F.concat_ws(" ", code, "measure_name"))
    for term, synonyms in (
        entry for terms in GLOSSARY.values() for entry in terms.items() if entry[1]
    ):
        text = F.regexp_replace(
            text, rf"(?<![^_])(?:{'|'.join(synonyms)})(?![^_])", term
        )
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[0-9]*[A-Z][^_]*"), 0))


def _load_measures_and_values(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load each release's measures that have at least one fact, and the facts with non-null values.

    Both identify a measure by ``variable``, an integer index ordered by release and id, which keeps fact rows small.
    """
    star = DerivedStarSchema(Extracts.in_folder(spark, data_dir))
    archive = Archive.in_folder(spark, data_dir)
    year = F.col("file_year").cast("string")
    latest_release = F.lit(RELEASES[-1])
    yearly_facts, yearly_measures, downloaded_facts = run_concurrently(
        spark,
        lambda: materialize(
            _with_release(
                union_all([star.facts(), archive.facts]), year, "facility_id", "value"
            )
        ),
        lambda: materialize(union_all([star.measures(), measures_of(archive.extract)])),
        lambda: materialize(
            keep_first(
                Downloads.in_folder(spark, data_dir).facts, FACTS.key, fact_precedence()
            )
        ),
    )
    name_counts = downloaded_facts.groupBy(
        "measure_id", "topic", "measure_name"
    ).count()
    downloaded_measures = keep_first(
        name_counts, ["measure_id"], [-F.col("count"), "measure_name"]
    )
    measure_cols = (
        "measure_id",
        F.coalesce(look_up(F.col("measure_id"), MEASURE_TOPICS), "topic").alias(
            "topic"
        ),
        is_secondary_metric().alias("is_secondary"),
        _extract_terms().alias("terms"),
    )
    facts = yearly_facts.unionByName(
        _with_release(downloaded_facts, latest_release, "facility_id", "value")
    )
    measures = (
        _with_release(yearly_measures, year, *measure_cols)
        .union(_with_release(downloaded_measures, latest_release, *measure_cols))
        .join(facts.select("variable").distinct(), "variable")
        .withColumns(
            {
                facet: F.array_intersect(F.lit(list(terms)), "terms")
                for facet, terms in GLOSSARY.items()
            }
        )
    )
    measures = with_dense_index(measures, "variable", "number")
    values = lookup_join(
        facts.dropna(), measures.select("variable", "number"), ["variable"]
    )
    return tuple(
        df.drop("variable").withColumnRenamed("number", "variable")
        for df in (measures, values)
    )


def _compute_concordance(values: DataFrame) -> DataFrame:
    """Compute Lin's concordance for each pair of measures from different releases, after trimming outliers.

    Unlike correlation, concordance also requires similar magnitudes, which distinguishes a rate from a correlated
    count. It is shrunk towards 0 when few hospitals have both values.
    """
    bucket = log_bucket("value")
    bounds = values.groupBy("variable").agg(
        F.percentile(bucket, [_TRIM_FRACTION, 1 - _TRIM_FRACTION]).alias("fences")
    )
    trimmed = attach(values, bounds, ["variable"]).where(
        bucket.between(F.col("fences")[0] - 1, F.col("fences")[1] + 1)
    )
    moments = compute_pairwise_moments(
        trimmed.withColumnsRenamed({"facility_id": "entity", "release": "family"}),
        _MIN_HOSPITALS,
    )
    denominator = (
        F.col("squares_a")
        + F.col("squares_b")
        + F.col("n") * (F.col("mean_a") - F.col("mean_b")) ** 2
    )
    shrinkage = F.col("n") / (F.col("n") + HALF_CONFIDENCE_HOSPITALS)
    return moments.select(
        "a",
        "b",
        (shrinkage * F.try_divide(2 * F.col("products"), denominator)).alias(
            "concordance"
        ),
    )


def _score_candidate_pairs(measures: DataFrame, concordance: DataFrame) -> DataFrame:
    """Return candidate pairs of an earlier measure ``a`` and a later measure ``b``, each with a match ``score``.

    A pair must share an id, a condition or some hospitals. Unless the ids match, it is excluded if the topics or
    secondary flags differ, or if the names conflict on a facet that both specify.
    """
    old = measures.select(F.col("variable").alias("a"), F.struct("*").alias("old"))
    new = measures.select(F.col("variable").alias("b"), F.struct("*").alias("new"))

    def has_same(attribute: str) -> Column:
        return F.col(f"old.{attribute}") == F.col(f"new.{attribute}")

    def agrees_on(facet: str) -> Column:
        return F.arrays_overlap(f"old.{facet}", f"new.{facet}") | (
            F.size(f"old.{facet}") * F.size(f"new.{facet}") == 0
        )

    same_subject = (
        has_same("condition") & has_same("outcome") & (F.size("old.condition") > 0)
    )
    name_pairs = union_all(
        old.join(new, cond).where("old.release < new.release")
        for cond in (has_same("measure_id"), same_subject)
    )
    pairs = (
        concordance.join(name_pairs.select("a", "b").distinct(), ["a", "b"], "full")
        .join(old, "a")
        .join(new, "b")
    )

    # The 2011 file combines what later became several topics, so match its measures on outcome instead of topic.
    same_topic = F.when(
        F.col("old.topic") == OUTCOMES.topic, has_same("outcome")
    ).otherwise(has_same("topic"))
    is_valid = (
        same_topic
        & has_same("is_secondary")
        & agrees_on("condition")
        & agrees_on("outcome")
        & agrees_on("unit")
    )
    jaccard = F.try_divide(
        F.size(F.array_intersect("old.terms", "new.terms")),
        F.size(F.array_union("old.terms", "new.terms")),
    )
    name_score = F.when(same_subject, 0.8 + 0.2 * jaccard).otherwise(
        F.zeroifnull(jaccard)
    )
    combined_score = (name_score + F.greatest("concordance", F.lit(0.0))) / 2
    score = F.when(has_same("measure_id"), 1.0).otherwise(
        F.least(stable_round(combined_score, 4), F.lit(0.9999))
    )
    return pairs.where(has_same("measure_id") | is_valid).select(
        "old.release", "a", "b", score.alias("score")
    )


def _build_chains(measures: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each ``variable`` to a ``chain`` and return it with its match ``score``.

    Releases are processed newest first. A measure joins a chain if they are mutual best matches, and otherwise
    starts a new chain. Exact id matches, the only ones that score 1, take priority for both measure and chain.
    """
    measure_window = Window.partitionBy("variable")
    chain_window = Window.partitionBy("chain")
    chains = create_empty_df(
        measures.sparkSession, "variable bigint, chain bigint, score double"
    )
    for release in reversed(RELEASES):
        members = chains.selectExpr("variable AS b", "chain")
        scores = candidates.where(F.col("release") == release).join(members, "b")
        scores = scores.groupBy(F.col("a").alias("variable"), "chain").agg(
            F.max("score").alias("score")
        )
        best_score = F.greatest(
            F.max("score").over(measure_window), F.max("score").over(chain_window)
        )
        eligible = scores.withColumn("rival", best_score).where(
            "score = 1 OR rival < 1"
        )
        ranks = [
            F.row_number().over(w.orderBy(F.desc("score"), "variable", "chain"))
            for w in (chain_window, measure_window)
        ]
        best_matches = eligible.withColumn("place", F.greatest(*ranks)).where(
            "place = 1"
        )
        assignments = measures.where(F.col("release") == release).join(
            best_matches, "variable", "left"
        )
        chains = materialize(
            chains.union(
                assignments.select("variable", F.coalesce("chain", "variable"), "score")
            )
        )
    return chains


def count_release_patterns(values: DataFrame) -> DataFrame:
    """Count hospitals per ``chain`` and ``bits``, a bitmask of the releases (at least two) in which they have values.

    Each hospital's chains are packed into one bitset per release to avoid shuffling every value.
    """
    words = [F.col(f"in_{release}") for release in RELEASES]
    bitsets = values.groupBy("facility_id", word_offset("chain").alias("word")).agg(
        *[
            F.bit_or(
                F.when(F.col("release") == r, bit_mask("chain")).otherwise(0)
            ).alias(f"in_{r}")
            for r in RELEASES
        ]
    )
    shared_mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        [old.bitwiseAND(new) for old, new in combinations(words, 2)],
    )
    release_mask = sum_columns(
        F.getbit(word, "place").cast("int") * (1 << n) for n, word in enumerate(words)
    )
    exploded = explode_set_bits(
        bitsets.withColumn("shared", shared_mask), "shared", "place"
    )
    return exploded.groupBy(
        (F.col("word") + F.col("place")).alias("chain"), release_mask.alias("bits")
    ).count()


def _build_links(
    measures: DataFrame, chains: DataFrame, values: DataFrame
) -> DataFrame:
    """Link every pair of measures in a chain. The link score is the minimum score of the steps between them."""
    release_bit = look_up(
        F.col("release"), {release: 1 << n for n, release in enumerate(RELEASES)}
    )
    member = F.struct("release", "measure_id", "score", release_bit.alias("bit"))
    chain_members = (
        measures.join(chains, "variable")
        .groupBy("chain")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    patterns = count_release_patterns(lookup_join(values, chains, ["variable"]))
    pattern_counts = patterns.groupBy("chain").agg(
        F.collect_list(F.struct("bits", "count")).alias("counts")
    )
    return (
        chain_members.join(pattern_counts, "chain", "left")
        .select("*", F.posexplode("members").alias("first", "old"))
        .select("*", F.posexplode("members").alias("last", "new"))
        .where("first < last")
        .selectExpr(
            "old.release AS from_release",
            "old.measure_id AS from_measure_id",
            "new.release AS to_release",
            "new.measure_id AS to_measure_id",
            "zeroifnull(aggregate(counts, 0L, (n, each) -> n + if(bit_count(each.bits & (old.bit | new.bit)) = 2, "
            "each.count, 0))) AS shared_hospitals",
            "array_min(slice(members.score, first + 1, last - first)) AS link_score",
        )
    )


@job
def map_measures_across_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_score: float = 0.3,
) -> DataFrame:
    """Write ``measure_crosswalk``, which links each measure to its successor in each later release.

    The releases are 2011, 2022, 2026 and the later downloads. Measures with an unchanged id get a ``link_score``
    of 1. Other scores give equal weight to name similarity and the concordance of per-hospital values, so renamed
    codes can still be matched. ``shared_hospitals`` counts the hospitals with a value for both measures.
    """
    measures, values = _load_measures_and_values(spark, data_dir)
    candidates = materialize(
        _score_candidate_pairs(measures, _compute_concordance(values)).where(
            F.col("score") >= min_score
        )
    )
    return publish_tables(
        spark,
        out_dir,
        {
            CROSSWALK: _build_links(
                measures, _build_chains(measures, candidates), values
            )
        },
    )[0]
