"""Which words and phrases set the comments on high-resistance tasks apart.

Equal comments are counted before their text is repaired and cut into phrases,
and phrases are counted before the shuffle, so neither a comment that very many
workers wrote nor a very common phrase lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.text import repair_mojibake

# Letters with their combining marks, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def phrases(text: Column, longest: int = 3) -> Column:
    """The distinct runs of one to ``longest`` successive words of ``text``, in lower case."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)

    def runs(found: Column, n: int) -> Column:
        # the last n - 1 words start no phrase of n words
        starts = F.slice(found, F.lit(1), F.greatest(F.size(found) - F.lit(n - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.concat_ws(" ", w, *[F.get(found, i + F.lit(k)) for k in range(1, n)]))

    # As an element of an array, the words are found once for each text, not once for each phrase.
    every = F.transform(F.array(words), lambda found: F.flatten(F.array(*[runs(found, n) for n in range(1, longest + 1)])))
    return F.array_distinct(every[0])


def comment_phrases(answers: DataFrame, friction_table: DataFrame, fields: Sequence[str] = S.OTHER_REASON_COLUMNS) -> DataFrame:
    """How much likelier each phrase is in comments on red tasks than in those on green ones.

    Returns ``(field, phrase, n_red, n_green, log_odds)``.  A comment counts once for each phrase it
    holds, and equal comments of different answers each count.  ``log_odds`` is the difference of the logarithmic
    odds, with half a comment added to either side, so a phrase that one side never uses has a finite value too.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    written = answers.select("task_id", F.inline(entries)).where(F.col("text").isNotNull())
    by_task = written.groupBy("task_id", "field", "text").agg(F.count(F.lit(1)).alias("n"))
    flagged = by_task.join(friction_table.select("task_id", (F.col("risk_flag") == "red").alias("red")), "task_id")
    counts = [F.sum(F.when(side, F.col("n")).otherwise(F.lit(0))) for side in (F.col("red"), ~F.col("red"))]
    comments = flagged.groupBy("field", "text").agg(counts[0].alias("red"), counts[1].alias("green"))
    # one row for each field
    totals = comments.groupBy("field").agg(F.sum("red").alias("all_red"), F.sum("green").alias("all_green"))
    found = (
        comments.select("field", "red", "green", F.explode(phrases(repair_mojibake(F.col("text")))).alias("phrase"))
        .groupBy("field", "phrase")
        .agg(F.sum("red").alias("n_red"), F.sum("green").alias("n_green"))
    )

    def log_odds(n: str, of: str) -> Column:
        return F.log((F.col(n) + F.lit(0.5)) / (F.col(of) - F.col(n) + F.lit(0.5)))

    return found.join(F.broadcast(totals), "field").select(
        "field", "phrase", "n_red", "n_green", (log_odds("n_red", "all_red") - log_odds("n_green", "all_green")).alias("log_odds")
    )
