"""What listeners will do in the coming week, learned from what others did after a like stretch of time.

The log is looked at once a week. Each look takes every listener's activity in the four weeks before it, and labels it by the week
after it. All listeners of a look are thus measured over the same days, and nothing in their features comes from later than the
look, so the length of a listener's history can't give the label away. The last look has no week after it: it is what gets scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.session import shared_dir

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
LOOK_BACK_WEEKS = 4

COUNTED_PAGES = {
    "plays": "NextSong", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist",
    "friends_added": "Add Friend", "adverts": "Roll Advert", "errors": "Error", "help_visits": "Help",
    "upgrade_visits": "Upgrade", "downgrade_visits": "Downgrade",
}
FEATURES = [*COUNTED_PAGES, "sessions", "active_days", "days_since_last", "paid"]


def weekly_activity(events: DataFrame, last_look: int) -> DataFrame:
    """user_id, look and the features of each listener with activity in the weeks before that look.

    ``last_look`` is the time in milliseconds of the latest look; the others lie whole weeks before it. Events are counted per
    listener, week and session day first, so a week that several looks share is not counted anew from its events.
    """
    weeks_back = F.floor((F.lit(last_look) - 1 - F.col("ts")) / F.lit(WEEK_MS))
    days = events.where(F.col("ts") < last_look).groupBy("userId", weeks_back.alias("week"), "sessionId", utc_date("ts").alias("day")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for name, page in COUNTED_PAGES.items()],
        F.max("ts").alias("last"), F.max_by("level", F.struct("ts", "level")).alias("level"),
    )
    looks = days.select("*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("week") - (LOOK_BACK_WEEKS - 1)), F.col("week"))).alias("looks_back"))
    look = F.lit(last_look) - F.col("looks_back") * WEEK_MS
    return looks.groupBy(F.col("userId").alias("user_id"), look.alias("look")).agg(
        *[F.sum(name).cast("double").alias(name) for name in COUNTED_PAGES],
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        F.count_distinct("day").cast("double").alias("active_days"),
        ((F.first(look) - F.max("last")) / F.lit(DAY_MS)).cast("double").alias("days_since_last"),
        (F.max_by("level", F.struct("last", "level")) == "paid").cast("double").alias("paid"),
    )


def held_out(key: str, share_pct: int = 20) -> Column:
    """TRUE for the same ``share_pct`` percent of keys each time; they are kept out of training."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("holdout")), F.lit(100)) < F.lit(share_pct)


def scored(looks: DataFrame, last_look: int, label: str, score: str) -> DataFrame:
    """Every look with its ``label`` (NULL for the last one), the ``score`` of a model fitted on earlier looks, and its ``split``.

    Listeners are held out with all their looks. Rare and common outcomes weigh alike in training. Without both outcomes there is
    nothing to learn, and the score is the share of the outcome, or 0.5 without any.
    """
    looks = looks.fillna(0.0, FEATURES).withColumn("split", F.when(F.col("look") == last_look, "score").when(held_out("user_id"), "test").otherwise("train"))
    looks = looks.checkpoint()
    train = looks.where("split = 'train'")
    share = train.agg(F.avg(label)).first()[0]
    kept = ["user_id", F.timestamp_millis("look").alias("as_of"), F.col(label).cast("int").alias(label)]
    if share in (None, 0.0, 1.0):
        return looks.select(*kept, F.lit(0.5 if share is None else share).alias(score), "split")
    weight = F.when(F.col(label) == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    vectors = train.select(array_to_vector(F.array(*FEATURES)).alias("features"), label, weight.alias("weight"))
    model = LogisticRegression(labelCol=label, weightCol="weight", maxIter=50, regParam=0.01).fit(vectors)  # scales the features itself
    # Scored from the coefficients: a fitted model holds its session, which can't always be sent to tasks.
    terms = [F.lit(float(c)) * F.col(name) for c, name in zip(model.coefficients, FEATURES)]
    odds = reduce(Column.__add__, terms, F.lit(float(model.intercept)))
    return looks.select(*kept, (1 / (1 + F.exp(-odds))).alias(score), "split")


def known_events(log: DataFrame) -> tuple[DataFrame, int]:
    """Events with a listener and a time, and the moment after the last of them."""
    shared_dir(log.sparkSession)
    events = log.where("userId <> '' AND ts IS NOT NULL").select("log_file", "line_no", "userId", "sessionId", "ts", "page", "level")
    events = events.repartition("log_file", "line_no").distinct()  # dealt out first, so that no task holds all rows of a large file
    return events, (log.where("userId <> ''").agg(F.max("ts")).first()[0] or 0) + 1


def within_week(after: DataFrame, looks: DataFrame, last_look: int, label: str) -> DataFrame:
    """Add ``label``: 1.0 if the listener has a time ``ts`` in ``after`` in the week from the look on, else 0.0; NULL for the last look."""
    look = F.lit(last_look) - (F.floor((F.lit(last_look) - 1 - F.col("ts")) / F.lit(WEEK_MS)) + 1) * WEEK_MS
    happened = after.select(F.col("userId").alias("user_id"), look.alias("look"), F.lit(1.0).alias(label)).distinct()
    labelled = looks.join(happened, ["user_id", "look"], "left")
    return labelled.withColumn(label, F.when(F.col("look") < last_look, F.coalesce(label, F.lit(0.0))))


def churn_prediction(log: DataFrame) -> DataFrame:
    """user_id, as_of, cancelled, churn_probability, split: who will confirm a cancellation in the week after each look.

    Listeners are looked at until they cancel. Rows with the split 'score' are the forecast for the week after the log ends.
    """
    events, last_look = known_events(log)
    cancelled = events.where("page = 'Cancellation Confirmation'").groupBy("userId").agg(F.min("ts").alias("ts"))
    looks = weekly_activity(events, last_look)
    gone = cancelled.select(F.col("userId").alias("user_id"), F.col("ts").alias("left_at"))
    staying = looks.join(gone, "user_id", "left").where("left_at IS NULL OR left_at >= look").drop("left_at")
    return scored(within_week(cancelled, staying, last_look, "cancelled"), last_look, "cancelled", "churn_probability")


def upgrade_propensity(log: DataFrame) -> DataFrame:
    """user_id, as_of, upgraded, upgrade_probability, split: which free listeners will be paid ones in the week after each look.

    Rows with the split 'score' are the forecast for the week after the log ends.
    """
    events, last_look = known_events(log)
    free = weekly_activity(events, last_look).where("paid = 0")
    return scored(within_week(events.where("level = 'paid'"), free, last_look, "upgraded"), last_look, "upgraded", "upgrade_probability")
