"""Batch matching against controls that have the same score.

A *level* is a score shared by many controls, which are assigned in tie-break order. Until a level is
exhausted, the score that a treated row matches does not depend on which control is next. Treated rows
nearest to the level therefore just request a control from it, the remaining rows are matched as if
the level had unlimited controls, and numbering all requests in turn order assigns the controls.
The result is valid up to a *cutoff*: the first request for an exhausted level, or the first match with
a distance tie between a level and another score. Unless it reaches such a tie, each pass exhausts a
level or completes the stratum, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import top_n_per_group, with_row_number
from equipoise.plans.staging import run_concurrently, stage_as_parquet

# Every row scans its stratum's list of levels, so less frequent scores are left to block matching.
_MAX_LEVELS = 64
# Columns of a finalized match; `wanted` is the number of controls the treated row still needs afterwards.
PICK_COLUMNS = ("stratum", "turn", "wanted", "subject", "control")

# Runs matching to completion on the given rows and tie-break columns, and returns the matches.
Matcher = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class MatchPassResult:
    """A pass's finalized matches (`picks`), pending rows (`waiting`), and whether to run another pass."""

    picks: DataFrame
    waiting: DataFrame
    worthwhile: bool


class TiedScores:
    """Batch matcher for each stratum's levels: the scores shared by more than `budget` controls."""

    def __init__(
        self,
        rows: DataFrame,
        order: str,
        tie_break: Sequence[str],
        budget: int,
        match: Matcher,
    ) -> None:
        self._order = order
        self._tie_break = list(tie_break)
        self._budget = budget
        self._match = match
        score_counts = (
            rows.where(~F.col("is_treated")).groupBy("stratum", "score").count()
        )
        frequent_scores = score_counts.where(F.col("count") > budget).withColumn(
            "heaviest_first", -F.col("count")
        )
        levels = top_n_per_group(
            frequent_scores, ["stratum"], ["heaviest_first", "score"], _MAX_LEVELS
        )
        self._scores = Lookup(
            levels.groupBy("stratum").agg(F.collect_list("score").alias("level_scores"))
        )
        self.exist = self._scores.row_count > 0

    def settle(self, pending: DataFrame) -> MatchPassResult | None:
        """Run one pass, or return None if so few treated rows map to a level that block matching is faster."""
        levels = self._levels(pending)
        with_level = stage_as_parquet(
            levels.attach(pending, ["stratum"]).select(
                *pending.columns, _assigned_level().alias("level")
            )
        )
        level_treated = with_level.where("is_treated AND level IS NOT NULL")
        if 4 * level_treated.count() <= self._budget:
            return None

        level_controls = with_level.where("NOT is_treated AND level IS NOT NULL")
        ranked_controls = with_row_number(
            level_controls, ["stratum", "level"], self._tie_break, "seat"
        )
        if self._order == "random":
            requests = self._picks_of_others(
                with_level.where(F.isnull("level")),
                ranked_controls,
                levels,
                _explode_control_requests(level_treated),
            )
        else:
            requests = _explode_control_requests(
                self._closest(level_treated, with_level, levels)
            )
        ranked_requests = with_row_number(
            requests.where(F.isnotnull("level")),
            ["stratum", "level"],
            ["moment"],
            "seat",
        )
        available_controls = ranked_controls.select(
            "stratum", "level", "seat", F.col("subject").alias("control")
        )
        level_matches = (
            ranked_requests.drop("control")
            .join(available_controls, ["stratum", "level", "seat"], "left")
            .drop("seat")
        )
        matches = stage_as_parquet(
            level_matches.unionByName(requests.where(F.isnull("level")))
        )

        if self._order == "closest":
            matches = matches.where(F.isnotnull("control"))
            return MatchPassResult(
                matches.select(*PICK_COLUMNS),
                self._without(pending, matches),
                matches.count() > self._budget,
            )
        cutoff = F.when(
            F.isnull("control") | F.col("torn"),
            F.struct("moment", F.isnull("control").alias("used_up")),
        )
        cutoffs = matches.groupBy("stratum").agg(F.min(cutoff).alias("stop"))
        cutoff_lookup = Lookup(cutoffs, used_up=F.count_if("stop.used_up"))
        matches = cutoff_lookup.attach(matches, ["stratum"]).where(
            "stop IS NULL OR moment < stop.moment"
        )
        # Strata without a cutoff are finished, as are treated rows whose turn precedes the cutoff.
        is_finished = F.isnull("stop") | (
            F.col("is_treated") & (F.col("turn") < F.col("stop.moment.turn"))
        )
        unfinished = (
            cutoff_lookup.attach(pending, ["stratum"])
            .where(~is_finished)
            .select(*pending.columns)
        )
        unfinished = unfinished.unionByName(
            cutoff_lookup.attach(pending, ["stratum"], "anti")
        )
        pending, level_match_count = run_concurrently(
            pending.sparkSession,
            lambda: self._without(unfinished, matches),
            matches.where(F.isnotnull("level")).count,
        )
        return MatchPassResult(
            matches.select(*PICK_COLUMNS),
            pending,
            cutoff_lookup.metrics["used_up"] > 0 or level_match_count > self._budget,
        )

    def _levels(self, pending: DataFrame) -> Lookup:
        """Return each stratum's non-exhausted `levels`, with the nearest control scores below and above each."""
        score = F.col("score")
        controls = self._scores.attach(pending.where(~F.col("is_treated")), ["stratum"])
        num_levels_below = F.size(F.filter("level_scores", lambda level: level < score))
        bucket = (
            2 * num_levels_below + F.array_contains("level_scores", score).cast("int")
        ).alias("stretch")
        bucket_bounds = controls.groupBy("stratum", bucket).agg(
            F.min(score).alias("low"), F.max(score).alias("high")
        )
        bucket_window = Window.partitionBy("stratum").orderBy("stretch")
        level = F.struct(
            F.col("low").alias("score"),
            F.lag("high", 1, float("-inf")).over(bucket_window).alias("floor"),
            F.lead("low", 1, float("inf")).over(bucket_window).alias("ceiling"),
        )
        level_buckets = bucket_bounds.withColumn("level", level).where(
            F.col("stretch") % 2 == 1
        )
        return Lookup(
            level_buckets.groupBy("stratum").agg(
                F.collect_list("level").alias("levels")
            )
        )

    def _picks_of_others(
        self,
        non_level_rows: DataFrame,
        ranked_controls: DataFrame,
        levels: Lookup,
        requests: DataFrame,
    ) -> DataFrame:
        """Match the treated rows that have no level, and append the results to `requests`.

        Each level's first controls act as proxies for the whole level. Proxies sort last in the tie-break,
        so a tie is detected when another level is at the same distance as the matched control.
        """
        if non_level_rows.where("is_treated").isEmpty():
            return requests
        subject, score = F.col("subject"), F.col("score")
        rows = non_level_rows.unionByName(
            ranked_controls.where(F.col("seat") <= self._budget // 2),
            allowMissingColumns=True,
        )
        tagged_subject = subject.withField("_seat", F.zeroifnull("seat")).withField(
            "_score", score
        )
        proxies_last_order = ["subject._seat", *self._tie_break]
        matches = self._match(
            rows.withColumn("subject", tagged_subject).drop("level", "seat"),
            proxies_last_order,
        )

        treated_score = subject["_score"]
        control_score = F.col("control._score")
        control_rank = F.col("control._seat")
        distance = F.abs(treated_score - control_score)
        is_tied = F.exists(
            "levels.score",
            lambda level: (level != control_score)
            & (F.abs(treated_score - level) == distance),
        )
        flagged_matches = levels.attach(matches, ["stratum"]).withColumn(
            "torn", is_tied | (control_rank == self._budget // 2)
        )
        additional_requests = flagged_matches.select(
            *("stratum", "turn", "wanted", "torn", _pick_sort_key()),
            F.when(control_rank > 0, control_score).alias("level"),
            *(
                F.col(name).dropFields("_seat", "_score").alias(name)
                for name in ("subject", "control")
            ),
        )
        return requests.unionByName(additional_requests)

    def _closest(
        self, level_treated: DataFrame, with_level: DataFrame, levels: Lookup
    ) -> DataFrame:
        """Return the treated rows that are mutual nearest neighbours with their assigned level."""
        treated = levels.attach(
            with_level.where("is_treated")
            .select("stratum", "score", "level")
            .distinct(),
            ["stratum"],
        )
        candidates = treated.select("*", F.explode("levels.score").alias("courted"))
        sort_key = F.struct(
            F.abs(F.col("score") - F.col("courted")),
            F.col("level").eqNullSafe(F.col("courted")),
        )
        best_per_level = candidates.groupBy(
            "stratum", F.col("courted").alias("level")
        ).agg(F.min(sort_key).alias("best"))
        with_best = Lookup(best_per_level).attach(level_treated, ["stratum", "level"])
        return with_best.where(
            F.struct(F.abs(F.col("score") - F.col("level")), F.lit(True))
            == F.col("best")
        )

    def _without(self, pending: DataFrame, matches: DataFrame) -> DataFrame:
        """Update `wanted` from `matches`, and drop matched controls and fully matched treated rows."""
        remaining_counts = matches.groupBy("stratum", "turn").agg(
            F.min("wanted").alias("still_wanted")
        )
        treated = pending.where("is_treated").join(
            remaining_counts, ["stratum", "turn"], "left"
        )
        treated = treated.withColumn(
            "wanted", F.coalesce("still_wanted", "wanted")
        ).where("wanted > 0")
        matched_control_keys = matches.select(
            "stratum", F.col("control").alias("subject")
        ).select(self._identity())
        controls = (
            pending.where(~F.col("is_treated"))
            .select("*", self._identity())
            .join(matched_control_keys, "identity", "anti")
        )
        return stage_as_parquet(
            treated.select(*pending.columns).union(controls.select(*pending.columns))
        )

    def _identity(self) -> Column:
        return F.struct("stratum", *self._tie_break).alias("identity")


def _assigned_level() -> Column:
    """Return a control's own level, or the level within a treated row's caliper that is its strictly nearest score."""
    score = F.col("score")

    def is_nearest(level: Column) -> Column:
        distance = F.abs(score - level["score"])
        return (distance <= F.col("caliper")) & (
            distance < F.least(score - level["floor"], level["ceiling"] - score)
        )

    return F.get(F.filter("levels", is_nearest), 0)["score"]


def _explode_control_requests(level_treated: DataFrame) -> DataFrame:
    """Explode each treated row into one request per control it still needs."""
    remaining_count = F.explode(F.sequence(F.col("wanted") - 1, F.lit(0))).alias(
        "wanted"
    )
    requests = level_treated.select(
        "stratum", "turn", "subject", "level", remaining_count
    )
    null_control = (
        F.lit(None).cast(level_treated.schema["subject"].dataType).alias("control")
    )
    return requests.select(
        "*", _pick_sort_key(), null_control, F.lit(False).alias("torn")
    )


def _pick_sort_key() -> Column:
    """Return a key that sorts matches in the order they are made."""
    return F.struct("turn", (-F.col("wanted")).alias("pick")).alias("moment")
