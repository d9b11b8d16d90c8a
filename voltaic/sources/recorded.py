"""Answers recorded during scheduled fetch runs, read in place of the API.

Each run asks for all feeds and repeats a request until data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetched_responses(answers: DataFrame) -> DataFrame:
    """What each run fetched: the first answer with status 200 and a body for each run and feed.

    ``attempts`` counts the requests up to that answer.  Runs that never got a
    feed's data have no row for it, and answers to later requests are left out.
    Only ids and times are shuffled, never bodies.
    """
    order = F.struct("ended_at", "response_id")
    tries = answers.select("run_id", "feed", order.alias("at"), ((F.col("status") == 200) & F.col("body").isNotNull()).alias("arrived"))
    first = tries.where("arrived").groupBy("run_id", "feed").agg(F.min("at").alias("first"))
    counted = (tries.join(first, ["run_id", "feed"]).where("at <= first")
               .groupBy(F.col("first.response_id").alias("response_id")).agg(F.count("*").alias("attempts")))
    return answers.join(counted, "response_id").select(
        "response_id", "run_id", "feed", F.col("ended_at").alias("fetched_at"), "status", "attempts", "body")
